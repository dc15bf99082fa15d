-- needs: delinquency_roll_rates
WITH RECURSIVE walk AS (
    SELECT report_year, from_state AS start_state, 1 AS months_ahead, to_state AS state, move_share AS chance
    FROM delinquency_roll_rates
    UNION ALL
    SELECT walk.report_year, start_state, months_ahead + 1, ifnull(to_state, state), sum(chance * ifnull(move_share, 1))
    FROM walk LEFT JOIN delinquency_roll_rates AS rolls ON rolls.report_year = walk.report_year AND from_state = state
    WHERE months_ahead < 36
    GROUP BY ALL
)
SELECT report_year, start_state, months_ahead,
    sum(if(state = 'current', chance, 0)) AS p_current, sum(if(state = '30', chance, 0)) AS p_30,
    sum(if(state = '60', chance, 0)) AS p_60, sum(if(state = '90+', chance, 0)) AS p_90_plus,
    sum(if(state = 'prepaid', chance, 0)) AS p_prepaid, sum(if(state = 'ended', chance, 0)) AS p_ended
FROM walk
GROUP BY ALL

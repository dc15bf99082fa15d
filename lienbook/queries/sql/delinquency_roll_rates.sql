-- needs: loan_monthly
WITH counted AS (
    SELECT year(date)::INT AS report_year,
        CASE
            WHEN previous_dq_status <= 0 THEN 'current'
            WHEN previous_dq_status >= 3 THEN '90+'
            ELSE (30 * previous_dq_status)::TEXT
        END AS from_state,
        CASE
            WHEN zero_balance_code = 1 THEN 'prepaid'
            WHEN zero_balance_code != 1 THEN 'ended'
            WHEN dq_status <= 0 THEN 'current'
            WHEN dq_status >= 3 THEN '90+'
            ELSE (30 * dq_status)::TEXT
        END AS to_state,
        count(*) AS moves, ifnull(sum(previous_weight), 0)::DECIMAL(24, 2) AS balance
    FROM loan_monthly
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER origin AS move_share, balance / nullif(sum(balance) OVER origin, 0) AS balance_share
FROM counted
WHERE from_state IS NOT NULL AND to_state IS NOT NULL
WINDOW origin AS (PARTITION BY report_year, from_state)

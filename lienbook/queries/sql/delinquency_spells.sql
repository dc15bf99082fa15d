-- Within an unbroken run, a month's date less its rank among the loan's delinquent months is constant.
-- needs: observations
WITH last_reports AS (
    SELECT * FROM observations
    QUALIFY record_id = max(record_id) OVER (PARTITION BY agency_id, loan_sequence_number, date)
), behind AS (
    SELECT *, date - to_months(rank() OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY date)::INT) AS run
    FROM last_reports
    WHERE dq_status >= 1
), spells AS (
    SELECT agency_id, loan_sequence_number, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS months,
        max(dq_status) AS worst_status, last(zero_balance_code ORDER BY date) AS last_code
    FROM behind
    GROUP BY agency_id, loan_sequence_number, run
)
SELECT spells.* EXCLUDE (last_code),
    CASE
        WHEN ifnull(last_code, after.zero_balance_code) IS NOT NULL THEN 'terminated'
        WHEN after.dq_status = 0 THEN 'cured'
        ELSE 'open'
    END AS outcome
FROM spells
LEFT JOIN last_reports AS after
    ON after.agency_id = spells.agency_id AND after.loan_sequence_number = spells.loan_sequence_number
    AND after.date = end_date + to_months(1)

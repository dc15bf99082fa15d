-- needs: valued_months
WITH last_reports AS (
    SELECT *, ltv_per_dollar * current_weight AS ltv, round(ltv, 9) > 100 AS is_underwater
    FROM valued_months
    QUALIFY record_id = max(record_id) OVER (PARTITION BY agency_id, loan_sequence_number, date)
)
SELECT property_state, date, count(*) AS loans, count(*) FILTER (is_underwater) AS underwater_loans,
    sum(current_weight)::DECIMAL(24, 2) AS balance,
    sum(if(is_underwater, current_weight, 0)) / nullif(balance, 0) AS underwater_share,
    sum(ltv * current_weight) / nullif(balance, 0) AS current_ltv
FROM last_reports
WHERE zero_balance_code IS NULL AND ltv IS NOT NULL
GROUP BY property_state, date

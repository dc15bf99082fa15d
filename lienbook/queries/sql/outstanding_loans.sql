-- The loans outstanding at the end of 2011, with the terms of the default model.
-- needs: valued_months
WITH last_reports AS (
    SELECT * FROM valued_months
    WHERE date = '2011-12-01'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY agency_id, loan_sequence_number)
)
SELECT agency_id, loan_sequence_number, current_weight AS balance, current_interest_rate::DOUBLE AS note_rate, rmm,
    credit_score, ltv_per_dollar * current_weight AS ccltv, dti, (original_interest_rate - sato)::DOUBLE AS sato,
    (nullif(loan_purpose, 'U') IN ('C', 'N', 'R'))::INT AS loan_purpose_r,
    (channel IN ('T', 'C', 'B', 'TPO'))::INT AS channel_tpo
FROM last_reports
WHERE zero_balance_code IS NULL AND (first_serious_dq_date <= date) IS NOT TRUE

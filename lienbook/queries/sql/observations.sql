-- The monthly rows of known loans, each with what the row exactly one month before it said.
-- needs: originations, history
SELECT agency_id, record_id, loan_sequence_number, date,
    coalesce(history.current_upb, if(agency_id = 1, original_upb, NULL)) AS current_upb,
    if(lag(date) OVER loan + to_months(1) = date, lag(history.current_upb) OVER loan, NULL) AS previous_upb,
    behind AS dq_status,
    if(lag(date) OVER loan + to_months(1) = date, lag(behind) OVER loan, NULL) AS previous_dq_status,
    loan_age, rmm, repurchase_flag, modification_flag, end_code AS zero_balance_code, ended_on AS zero_balance_date,
    current_interest_rate
FROM history JOIN originations USING (agency_id, loan_sequence_number)
WINDOW loan AS (PARTITION BY agency_id, loan_sequence_number ORDER BY date, record_id)

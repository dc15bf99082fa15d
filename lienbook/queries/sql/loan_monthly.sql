-- The loan-month panel.
-- needs: enriched_loans, observations
SELECT agency_id, record_id, enriched_loans.* EXCLUDE (agency_id),
    observations.* EXCLUDE (agency_id, record_id, loan_sequence_number, zero_balance_code, zero_balance_date),
    zero_balance_code,
    ifnull(current_upb, original_upb) AS current_weight,
    ifnull(previous_upb, original_upb) AS previous_weight
FROM observations JOIN enriched_loans USING (agency_id, loan_sequence_number)

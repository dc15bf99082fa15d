-- The severity and the risk factors of each liquidated loan; those that are unknown are null.
-- needs: liquidated_loans, enriched_loans, monthly_hpi
SELECT (owed + spent - received) / owed AS severity,
    oltv::DOUBLE * owed / nullif(original_upb, 0) * hpi_at_origination / nullif(hpi, 0) AS exit_ltv,
    ifnull(mip, 0) AS mip, ln(owed) AS log_exposure,
    if(date < first_serious_dq_date, 0, date_diff('month', first_serious_dq_date, date)) AS months_in_default
FROM liquidated_loans
JOIN enriched_loans USING (agency_id, loan_sequence_number)
JOIN monthly_hpi USING (hpi_index_id, date)

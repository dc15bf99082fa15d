-- needs: enriched_loans
SELECT loan.agency_id, loan.loan_sequence_number, loan.pre_harp_loan_sequence_number,
    earlier.agency_id IS NOT NULL AS predecessor_found, earlier.vintage AS predecessor_vintage,
    earlier.final_zero_balance_code AS predecessor_zero_balance_code,
    loan.original_interest_rate - earlier.original_interest_rate AS rate_change,
    loan.oltv - earlier.oltv AS ltv_change, loan.original_upb - earlier.original_upb AS balance_change,
    loan.first_serious_dq_date IS NOT NULL AS defaulted
FROM enriched_loans AS loan
LEFT JOIN enriched_loans AS earlier
    ON earlier.agency_id = loan.agency_id AND earlier.loan_sequence_number = loan.pre_harp_loan_sequence_number
WHERE loan.pre_harp_loan_sequence_number IS NOT NULL

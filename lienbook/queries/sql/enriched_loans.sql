-- Every loan with its outcomes, price index, spread and predecessor.
-- needs: loan_outcomes, assign_hpi_index, spread_at_origination
SELECT agency_id, loan_sequence_number, credit_score, first_payment_date, first_time_homebuyer_flag, maturity_date,
    outcome.msa, mip, number_of_units, occupancy_status, ocltv, dti, original_upb, oltv, original_interest_rate,
    channel, prepayment_penalty_flag, product_type, property_state, property_type, postal_code, loan_purpose,
    original_loan_term, number_of_borrowers, seller_name, outcome.servicer_name, super_conforming_flag,
    if(
        agency_id = 0 AND batch = 'HARP',
        (
            SELECT min(link.pre_harp_loan_sequence_number) FROM fannie_harp_mapping AS link
            WHERE link.post_harp_loan_sequence_number = loan.loan_sequence_number
        ),
        pre_harp_loan_sequence_number
    ) AS pre_harp_loan_sequence_number,
    vintage, hpi_index_id, hpi_at_origination, final_zero_balance_code, final_zero_balance_date,
    first_serious_dq_date, sato, co_borrower_credit_score, mortgage_insurance_type, relocation_mortgage_indicator
FROM originations AS loan
JOIN loan_outcomes AS outcome USING (agency_id, loan_sequence_number)
JOIN assign_hpi_index USING (agency_id, loan_sequence_number)
JOIN spread_at_origination USING (agency_id, loan_sequence_number)

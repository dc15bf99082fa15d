-- What a warehouse holds of each batch.
-- needs: enriched_loans, observations, zero_balance_observations
WITH months AS (
    SELECT agency_id, loan_sequence_number, count(*) AS reports, sum(current_upb) AS owed FROM observations GROUP BY ALL
), endings AS (
    SELECT agency_id, loan_sequence_number, count(*) AS ends FROM zero_balance_observations GROUP BY ALL
)
SELECT agency_id, batch, count(*) AS loans, ifnull(sum(original_upb), 0)::DECIMAL(24, 2) AS original_balance,
    count(first_serious_dq_date) AS defaulted_loans, count(pre_harp_loan_sequence_number) AS linked_loans,
    count(hpi_at_origination) AS indexed_loans, count(sato) AS spread_loans,
    ifnull(sum(reports), 0)::BIGINT AS observations, ifnull(sum(ends), 0)::BIGINT AS terminations,
    ifnull(sum(owed), 0)::DECIMAL(24, 2) AS current_balance
FROM enriched_loans
JOIN (SELECT agency_id, loan_sequence_number, batch FROM originations) USING (agency_id, loan_sequence_number)
LEFT JOIN months USING (agency_id, loan_sequence_number)
LEFT JOIN endings USING (agency_id, loan_sequence_number)
GROUP BY ALL

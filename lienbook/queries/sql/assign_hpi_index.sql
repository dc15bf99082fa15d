-- Each loan's price index and its level two months before the first payment.
-- needs: loan_outcomes, hpi_index_catalog, monthly_hpi
WITH chosen AS (
    SELECT agency_id, loan_sequence_number, outcome.msa, (first_payment_date - to_months(2))::DATE AS date,
        coalesce(
            (
                SELECT hpi_index_id FROM hpi_index_catalog
                WHERE hpi_index_id = outcome.msa AND first_date < first_payment_date - to_months(1)
            ),
            (SELECT min(hpi_index_id) FROM hpi_index_catalog WHERE name = property_state),
            0
        ) AS hpi_index_id
    FROM originations JOIN loan_outcomes AS outcome USING (agency_id, loan_sequence_number)
)
SELECT agency_id, loan_sequence_number, msa, hpi_index_id, hpi AS hpi_at_origination
FROM chosen LEFT JOIN monthly_hpi USING (hpi_index_id, date)

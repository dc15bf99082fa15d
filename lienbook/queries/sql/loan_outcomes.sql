-- What each loan's history comes to.
-- needs: originations, history
WITH told AS (
    SELECT agency_id, loan_sequence_number,
        min(date) FILTER (is_default) AS first_serious_dq_date,
        first(end_code ORDER BY date, record_id) FILTER (zero_balance_code IS NOT NULL) AS final_zero_balance_code,
        first(ended_on ORDER BY date, record_id) FILTER (zero_balance_code IS NOT NULL) AS final_zero_balance_date,
        last(msa ORDER BY date, record_id) FILTER (msa != 0) AS last_msa,
        first(servicer_name ORDER BY date, record_id) FILTER (servicer_name IS NOT NULL) AS first_servicer
    FROM history
    GROUP BY ALL
)
SELECT agency_id, loan_sequence_number, first_serious_dq_date, final_zero_balance_code, final_zero_balance_date,
    if(agency_id = 0, last_msa, msa) AS msa,
    if(agency_id = 0, first_servicer, servicer_name) AS servicer_name
FROM originations LEFT JOIN told USING (agency_id, loan_sequence_number)

-- needs: history
SELECT agency_id, loan_sequence_number, count(*) AS history_rows,
    min(date) FILTER (is_default) AS first_serious_dq_date,
    first(end_code ORDER BY date, record_id) FILTER (zero_balance_code IS NOT NULL) AS final_zero_balance_code,
    first(ended_on ORDER BY date, record_id) FILTER (zero_balance_code IS NOT NULL) AS final_zero_balance_date
FROM history
GROUP BY ALL

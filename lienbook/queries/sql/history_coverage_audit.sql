-- needs: originations, history
WITH gaps AS (
    SELECT agency_id, loan_sequence_number,
        date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date_trunc('month', date)) AS missing
    FROM history
    GROUP BY ALL
), marks AS (
    SELECT agency_id, batch, 1 AS loans, (missing IS NULL)::INT AS loans_without_history, missing AS missing_months
    FROM originations LEFT JOIN gaps USING (agency_id, loan_sequence_number)
    UNION ALL BY NAME
    SELECT agency_id, history.batch, 1 AS history_rows, (originations.batch IS NULL)::INT AS orphan_rows,
        (record_id > min(record_id) OVER (PARTITION BY agency_id, loan_sequence_number, date))::INT AS repeated_rows,
        (date < max(date) OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY record_id))::INT AS late_rows
    FROM history LEFT JOIN originations USING (agency_id, loan_sequence_number)
)
SELECT agency_id, batch, sum(coalesce(COLUMNS(* EXCLUDE (agency_id, batch)), 0))::BIGINT
FROM marks
GROUP BY agency_id, batch

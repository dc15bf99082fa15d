-- needs: originations, history
WITH last_reports AS (
    SELECT agency_id, loan_sequence_number, date_trunc('month', date)::DATE AS month, current_upb, end_code,
        ifnull(original_upb, 0) AS lent
    FROM history JOIN originations USING (agency_id, loan_sequence_number)
    WINDOW last_first AS (PARTITION BY agency_id, loan_sequence_number, month ORDER BY date DESC, record_id DESC)
    QUALIFY row_number() OVER last_first = 1
), counted AS (
    SELECT *, if(end_code IS NULL, ifnull(last_value(current_upb IGNORE NULLS) OVER so_far, lent), 0) AS owed
    FROM last_reports
    WINDOW so_far AS (PARTITION BY agency_id, loan_sequence_number ORDER BY month)
    QUALIFY (month > min(month) FILTER (end_code IS NOT NULL) OVER so_far) IS NOT TRUE
), moves AS (
    SELECT *, lag(owed) OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY month) AS carried,
        ifnull(carried, lent) - owed AS fall
    FROM counted
), sums AS (
    SELECT agency_id, month, sum(owed - ifnull(carried, 0)) AS change,
        sum(lent) FILTER (carried IS NULL) AS added,
        sum(-fall) FILTER (end_code IS NULL AND fall < 0) AS increased,
        sum(fall) FILTER (end_code IS NULL AND fall > 0) AS repaid,
        sum(fall) FILTER (end_code = 1) AS paid_off,
        sum(fall) FILTER (end_code IN (2, 3, 9, 15)) AS liquidated,
        sum(fall) FILTER (end_code NOT IN (1, 2, 3, 9, 15)) AS other_removed
    FROM moves
    GROUP BY agency_id, month
), balances AS (
    SELECT agency_id, month, sum(change) OVER so_far - change AS opening_balance, added, increased, repaid, paid_off,
        liquidated, other_removed, sum(change) OVER so_far AS closing_balance
    FROM sums
    WINDOW so_far AS (PARTITION BY agency_id ORDER BY month)
)
SELECT agency_id, month, coalesce(COLUMNS(* EXCLUDE (agency_id, month)), 0)::DECIMAL(24, 2) FROM balances

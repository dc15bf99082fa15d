-- The exact counts of active and ever-delinquent loans.
-- needs: loan_monthly
WITH dated AS (SELECT *, year(date)::INT AS report_year FROM loan_monthly)
SELECT ['state_year', 'state', 'year', 'all'][grouping(property_state, report_year) + 1] AS grain,
    property_state, report_year, count(*) AS loan_months,
    count(DISTINCT (agency_id, loan_sequence_number)) AS active_loans,
    count(DISTINCT (agency_id, loan_sequence_number)) FILTER (dq_status >= 1) AS delinquent_loans
FROM dated
GROUP BY CUBE (property_state, report_year)

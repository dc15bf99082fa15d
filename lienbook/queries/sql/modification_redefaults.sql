-- needs: observations
WITH modified AS (
    SELECT agency_id, loan_sequence_number, min(date) AS modified_on
    FROM observations
    WHERE modification_flag = 'Y'
    GROUP BY ALL
)
SELECT agency_id, year(modified_on)::INT AS modification_year,
    count(DISTINCT loan_sequence_number) AS modified_loans,
    count(DISTINCT loan_sequence_number)
        FILTER (dq_status >= 2 AND date_diff('month', modified_on, date) BETWEEN 1 AND 12) AS redefaulted_loans,
    redefaulted_loans / modified_loans AS redefault_rate
FROM modified JOIN observations USING (agency_id, loan_sequence_number)
GROUP BY agency_id, modification_year

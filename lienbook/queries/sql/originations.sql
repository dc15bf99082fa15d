-- Both agencies' loans as their loan files describe them.
-- needs: normalize_fannie_loans, normalize_freddie_loans
SELECT 0 AS agency_id, *
FROM normalize_fannie_loans
JOIN (SELECT DISTINCT loan_sequence_number, batch FROM fannie_acquisitions) USING (loan_sequence_number)
UNION ALL BY NAME
SELECT 1 AS agency_id, *
FROM normalize_freddie_loans
JOIN (SELECT DISTINCT loan_sequence_number, batch FROM freddie_originations) USING (loan_sequence_number)

-- needs: valued_months
WITH ages AS (
    SELECT (50 * floor(credit_score / 50))::INT AS fico_bucket, loan_age,
        count(DISTINCT (agency_id, loan_sequence_number)) AS at_risk,
        count(DISTINCT (agency_id, loan_sequence_number)) FILTER (defaulted = 1) AS defaults
    FROM valued_months
    WHERE is_at_risk AND loan_age IS NOT NULL
    GROUP BY ALL
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY fico_bucket ORDER BY loan_age) AS survival FROM ages

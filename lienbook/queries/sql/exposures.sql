-- The at-risk months that have every risk factor. `sato` becomes the market rate; the spread is `true_spread`.
-- needs: valued_months
SELECT * REPLACE ((original_interest_rate - sato)::DECIMAL(8, 3) AS sato), sato AS true_spread
FROM valued_months
WHERE is_at_risk AND COLUMNS(['hpi', 'credit_score', 'dti', 'oltv']) IS NOT NULL

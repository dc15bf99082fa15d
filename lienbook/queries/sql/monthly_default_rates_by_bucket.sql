-- needs: valued_months
SELECT vintage, (50 * floor(credit_score / 50))::INT AS fico_bucket,
    (0.5 * floor(2 * original_interest_rate))::DECIMAL(8, 1) AS rate_bucket, date,
    sum(previous_weight) FILTER (defaulted = 1)::DECIMAL(24, 2) AS defaulted_balance,
    sum(previous_weight) FILTER (is_at_risk)::DECIMAL(24, 2) AS denom
FROM valued_months
WHERE vintage BETWEEN 2003 AND 2011 AND date BETWEEN '2006-01-01' AND '2013-12-01'
GROUP BY ALL

-- needs: bucketed_default_rates
SELECT credit_score AS fico_bucket, sum(denom)::DECIMAL(24, 2) AS balance,
    sum(defaulted_balance) / nullif(balance, 0) AS default_rate,
    1 - pow(1 - default_rate, 12) AS annualized_rate, (balance > 1e10) IS TRUE AS above_floor
FROM bucketed_default_rates
GROUP BY credit_score

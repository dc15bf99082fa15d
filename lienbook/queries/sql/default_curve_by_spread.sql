-- needs: exposures
SELECT (0.1 * floor(10 * true_spread))::DECIMAL(8, 1) AS spread_bucket, sum(previous_weight)::DECIMAL(24, 2) AS balance,
    sum(previous_weight) FILTER (defaulted = 1) / nullif(balance, 0) AS default_rate,
    1 - pow(1 - default_rate, 12) AS annualized_rate, (balance > 1e10) IS TRUE AS above_floor
FROM exposures
WHERE vintage BETWEEN 2005 AND 2007 AND date BETWEEN '2009-01-01' AND '2011-12-01'
GROUP BY spread_bucket

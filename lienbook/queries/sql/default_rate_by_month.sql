-- needs: monthly_default_rates_by_bucket
SELECT date, sum(defaulted_balance) / nullif(sum(denom), 0) AS default_rate,
    1 - pow(1 - default_rate, 12) AS annualized_rate
FROM monthly_default_rates_by_bucket
WHERE vintage <= least(2007, year(date) - 1)
GROUP BY date

-- needs: valued_months
SELECT year(date)::INT AS report_year, (0.5 * floor(2 * incentive))::DECIMAL(8, 1) AS incentive_bucket,
    count(*) AS loan_months,
    ifnull(sum(previous_weight), 0)::DECIMAL(24, 2) AS balance,
    ifnull(sum(previous_weight) FILTER (zero_balance_code = 1), 0)::DECIMAL(24, 2) AS prepaid_balance,
    100 - 100 * pow(1 - prepaid_balance / nullif(balance, 0), 12) AS cpr
FROM valued_months
GROUP BY report_year, incentive_bucket

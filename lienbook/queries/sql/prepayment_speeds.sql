-- needs: loan_monthly
SELECT agency_id, vintage, date,
    ifnull(sum(previous_weight), 0)::DECIMAL(24, 2) AS balance,
    ifnull(sum(previous_weight) FILTER (zero_balance_code = 1), 0)::DECIMAL(24, 2) AS prepaid_balance,
    prepaid_balance / nullif(balance, 0) AS monthly_rate,
    100 - 100 * pow(1 - monthly_rate, 12) AS cpr
FROM loan_monthly
GROUP BY agency_id, vintage, date

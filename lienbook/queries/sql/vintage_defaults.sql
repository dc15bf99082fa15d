-- needs: weighted_loans
SELECT vintage, count(*) AS loan_count, ifnull(sum(original_upb), 0)::DECIMAL(24, 2) AS original_balance,
    count(first_serious_dq_date) AS defaulted_loans,
    ifnull(sum(defaulted_upb), 0)::DECIMAL(24, 2) AS defaulted_balance,
    defaulted_balance / nullif(original_balance, 0) AS default_rate
FROM weighted_loans
WHERE vintage IS NOT NULL
GROUP BY vintage

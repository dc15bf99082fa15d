-- needs: bubble_loans
SELECT msa, count(*) AS loan_count, sum(original_upb)::DECIMAL(24, 2) AS balance,
    sum(defaulted_upb) / nullif(balance, 0) AS default_rate
FROM bubble_loans
GROUP BY msa

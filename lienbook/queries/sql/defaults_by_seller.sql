-- needs: bubble_loans
SELECT seller_name AS name, count(*) AS loan_count,
    sum(original_upb)::DECIMAL(24, 2) AS original_balance,
    sum(defaulted_upb)::DECIMAL(24, 2) AS defaulted_balance,
    weighted_avg(credit_score, nullif(weight, 0)) AS fico,
    weighted_avg(oltv, nullif(weight, 0)) AS oltv
FROM bubble_loans
WHERE seller_name IS NOT NULL
GROUP BY seller_name

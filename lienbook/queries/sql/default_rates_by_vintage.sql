-- needs: weighted_loans
SELECT vintage, count(*) AS loan_count,
    sum(original_upb)::DECIMAL(24, 2) AS original_balance,
    sum(defaulted_upb)::DECIMAL(24, 2) AS defaulted_balance,
    weighted_avg(credit_score, nullif(weight, 0)) AS credit_score,
    stddev_samp(credit_score) AS credit_score_sd,
    weighted_avg(oltv, nullif(weight, 0)) AS original_ltv,
    weighted_avg(ocltv, nullif(weight, 0)) AS original_cltv,
    weighted_avg(dti, nullif(weight, 0)) AS dti
FROM weighted_loans
WHERE vintage BETWEEN 1999 AND 2013
GROUP BY vintage

-- Groups are formed on exact values and only then labelled.
-- needs: exposures
WITH grouped AS (
    SELECT credit_score, (5 * floor(round(ccltv, 9) / 5))::INT AS ltv_label, dti, original_interest_rate, sato,
        loan_purpose, channel,
        sum(previous_weight) FILTER (defaulted = 1)::DECIMAL(24, 2) AS defaulted_balance,
        sum(previous_weight)::DECIMAL(24, 2) AS denom
    FROM exposures
    WHERE vintage BETWEEN 2005 AND 2007 AND date BETWEEN '2009-01-01' AND '2011-12-01'
    GROUP BY ALL
)
SELECT (10 * floor(credit_score / 10))::INT AS credit_score, ltv_label AS ccltv, (3 * floor(dti / 3))::INT AS dti,
    (0.1 * floor(10 * sato))::DECIMAL(8, 1) AS sato, loan_purpose, channel, defaulted_balance, denom
FROM grouped

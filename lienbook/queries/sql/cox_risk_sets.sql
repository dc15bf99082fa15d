-- needs: model_frame
WITH scored AS (
    SELECT *,
        -0.01 * (credit_score - avg(credit_score) OVER ()) + 0.015 * (ccltv - avg(ccltv) OVER ())
            + 0.02 * (dti - avg(dti) OVER ()) + 0.3 * loan_purpose_r + 0.2 * channel_tpo
            + 0.1 * (sato - avg(sato) OVER ()) AS score,
        exp(score) AS weight
    FROM model_frame
), ranked AS (
    SELECT *,
        sum(weight) OVER age - sum(weight * defaulted) OVER age
            * (row_number() OVER (PARTITION BY loan_age, defaulted) - 1) / sum(defaulted) OVER age AS faced
    FROM scored
    WINDOW age AS (PARTITION BY loan_age)
)
SELECT loan_age, count(*) AS at_risk, sum(defaulted)::BIGINT AS events, sum(weight) AS weight_sum,
    sum(weight * defaulted) AS event_weight_sum,
    weighted_avg(credit_score, weight) AS mean_credit_score, weighted_avg(ccltv, weight) AS mean_ccltv,
    weighted_avg(dti, weight) AS mean_dti, weighted_avg(sato, weight) AS mean_sato,
    sum(if(defaulted = 1, score - ln(faced), 0)) AS log_likelihood
FROM ranked
GROUP BY loan_age

-- needs: default_rates_by_vintage
SELECT vintage, defaulted_balance / nullif(original_balance, 0) AS default_rate,
    original_balance / 1e9 AS volume_billions, credit_score,
    credit_score - 2 * credit_score_sd AS score_low_2, credit_score - credit_score_sd AS score_low_1,
    credit_score + credit_score_sd AS score_high_1, credit_score + 2 * credit_score_sd AS score_high_2
FROM default_rates_by_vintage

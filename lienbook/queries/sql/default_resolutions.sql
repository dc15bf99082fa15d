-- needs: enriched_loans
WITH resolved AS (
    SELECT vintage,
        CASE
            WHEN final_zero_balance_code IS NULL THEN 'unresolved'
            WHEN final_zero_balance_code = 1 THEN 'paid_off'
            WHEN final_zero_balance_code IN (2, 3, 9, 15) THEN 'liquidated'
            ELSE 'other'
        END AS resolution,
        count(*) AS loans, ifnull(sum(original_upb), 0)::DECIMAL(24, 2) AS original_balance,
        avg(date_diff('month', first_serious_dq_date, final_zero_balance_date)) AS mean_months_to_end
    FROM enriched_loans
    WHERE first_serious_dq_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, original_balance / nullif(sum(original_balance) OVER (PARTITION BY vintage), 0) AS balance_share
FROM resolved

-- needs: enriched_loans
WITH aged AS (
    SELECT vintage, ifnull(original_upb, 0) AS lent,
        date_diff('month', first_payment_date, first_serious_dq_date) AS age
    FROM enriched_loans
    WHERE vintage BETWEEN 1999 AND 2013
), months AS (
    SELECT vintage, unnest(generate_series(0, greatest(max(age), 0)))::INT AS months_on_book FROM aged GROUP BY vintage
)
SELECT vintage, months_on_book, count(*) FILTER (age <= months_on_book) AS defaulted_loans,
    sum(if(age <= months_on_book, lent, 0))::DECIMAL(24, 2) AS defaulted_balance,
    defaulted_balance / nullif(sum(lent), 0) AS cumulative_rate
FROM months JOIN aged USING (vintage)
GROUP BY vintage, months_on_book

-- needs: defaults_by_seller
WITH rated AS (SELECT *, defaulted_balance / nullif(original_balance, 0) AS default_rate FROM defaults_by_seller)
SELECT name, row_number() OVER (ORDER BY default_rate DESC NULLS FIRST, name)::INT AS ranking, loan_count,
    default_rate, fico, oltv, (original_balance > 1e10) IS TRUE AS above_floor
FROM rated

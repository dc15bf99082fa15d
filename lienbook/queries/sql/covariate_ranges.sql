-- needs: model_frame
WITH long AS (
    UNPIVOT (SELECT COLUMNS(['ccltv', 'credit_score', 'dti', 'sato'])::DOUBLE FROM model_frame)
    ON COLUMNS(*) INTO NAME variable VALUE x
)
SELECT variable, count(x) AS row_count, quantile_cont(x, 0.02) AS low, quantile_cont(x, 0.98) AS high, avg(x) AS mean
FROM (VALUES ('ccltv'), ('credit_score'), ('dti'), ('sato')) AS wanted (variable) LEFT JOIN long USING (variable)
GROUP BY variable

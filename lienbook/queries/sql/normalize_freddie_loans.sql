-- Freddie's loans in the common form.
WITH typed AS (
    SELECT DISTINCT loan_sequence_number, * EXCLUDE (loan_sequence_number, batch) REPLACE (
        try_cast(regexp_extract(credit_score, '^ *-?\d{1,9} *$') AS INT) AS credit_score,
        try_cast(regexp_extract(mip, '^ *-?\d{1,9} *$') AS INT) AS mip,
        try_cast(regexp_extract(dti, '^ *-?\d{1,9} *$') AS INT) AS dti,
        try_cast(regexp_extract(postal_code, '^ *-?\d{1,9} *$') AS INT) AS postal_code,
        try_strptime(regexp_extract(first_payment_date::TEXT, '^\d{6}$'), '%Y%m')::DATE AS first_payment_date,
        try_strptime(regexp_extract(maturity_date::TEXT, '^\d{6}$'), '%Y%m')::DATE AS maturity_date,
        try_cast(oltv AS DECIMAL(7, 3)) AS oltv
    )
    FROM freddie_originations
)
SELECT *, year(first_payment_date)::INT AS vintage FROM typed

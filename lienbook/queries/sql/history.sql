-- Both agencies' monthly rows, with converted values beside the raw ones.
WITH stacked AS (
    SELECT 0 AS agency_id, *,
        regexp_full_match(dq_status, '[2-6]') AS is_default,
        repurchase_make_whole_proceeds_flag AS repurchase_flag,
        try_strptime(regexp_extract(zero_balance_date, '^\d\d?/[1-9]\d{3}$'), '%m/%Y')::DATE AS ended_on
    FROM fannie_performance
    UNION ALL BY NAME
    SELECT 1 AS agency_id,
        * REPLACE (
            try_cast(regexp_extract(net_sales_proceeds, '^ *-?\d+(\.\d+)? *$') AS DECIMAL(14, 2)) AS net_sales_proceeds
        ),
        NOT regexp_full_match(dq_status, '[01]') AS is_default,
        try_strptime(regexp_extract(zero_balance_effective_date::TEXT, '^\d{6}$'), '%Y%m')::DATE AS ended_on,
        try_strptime(regexp_extract(ddlpi::TEXT, '^\d{6}$'), '%Y%m')::DATE AS last_paid_installment_date
    FROM freddie_performance
)
SELECT *, reporting_period AS date,
    if(agency_id = 1 AND dq_status = 'R', 999, try_cast(regexp_extract(dq_status, '^ *-?\d{1,9} *$') AS INT)) AS behind,
    try_cast(regexp_extract(zero_balance_code, '^ *-?\d{1,9} *$') AS INT) AS end_code
FROM stacked

WITH named AS (
    SELECT *,
        lag(servicer_name) OVER (PARTITION BY loan_sequence_number ORDER BY reporting_period, record_id) AS earlier
    FROM fannie_performance
    WHERE servicer_name IS NOT NULL
)
SELECT year(reporting_period)::INT AS report_year, earlier AS from_servicer, servicer_name AS to_servicer,
    count(*) AS transfers, count(DISTINCT loan_sequence_number) AS loans,
    ifnull(sum(current_upb), 0)::DECIMAL(24, 2) AS balance
FROM named
WHERE earlier != servicer_name
GROUP BY ALL

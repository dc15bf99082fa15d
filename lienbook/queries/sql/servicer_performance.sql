-- Each servicer's share of seriously delinquent months and its prepayment speed, by agency and year.
-- needs: loan_monthly
SELECT ['Fannie Mae', 'Freddie Mac'][agency_id + 1] AS agency, servicer_name AS servicer,
    year(date)::INT AS report_year, count(*) AS loan_months,
    count(*) FILTER (dq_status >= 2) / count(*) AS serious_share,
    100 - 100 * pow(1 - sum(if(zero_balance_code = 1, previous_weight, 0)) / nullif(sum(previous_weight), 0), 12) AS cpr
FROM loan_monthly
GROUP BY ALL

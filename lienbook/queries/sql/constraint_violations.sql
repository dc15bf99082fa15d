-- Each row as its key, a list of texts, and its whole content as JSON.
WITH keyed (table_name, key, content) AS (
    SELECT 'fannie_acquisitions', [loan_sequence_number], to_json(t) FROM fannie_acquisitions AS t
    UNION ALL SELECT 'fannie_performance', [loan_sequence_number, reporting_period::TEXT], to_json(t)
        FROM (SELECT * EXCLUDE (record_id) FROM fannie_performance) AS t
    UNION ALL SELECT 'fannie_harp_mapping', [pre_harp_loan_sequence_number], to_json(t) FROM fannie_harp_mapping AS t
    UNION ALL SELECT 'freddie_originations', [loan_sequence_number], to_json(t) FROM freddie_originations AS t
    UNION ALL SELECT 'freddie_performance', [loan_sequence_number, reporting_period::TEXT], to_json(t)
        FROM (SELECT * EXCLUDE (record_id) FROM freddie_performance) AS t
    UNION ALL SELECT 'hpi_national', [division, yr::TEXT, qtr::TEXT], to_json(t) FROM hpi_national AS t
    UNION ALL SELECT 'hpi_state', [state, yr::TEXT, qtr::TEXT], to_json(t) FROM hpi_state AS t
    UNION ALL SELECT 'hpi_metro_purchase', [cbsa::TEXT, yr::TEXT, qtr::TEXT], to_json(t) FROM hpi_metro_purchase AS t
    UNION ALL SELECT 'hpi_metro_all', [cbsa::TEXT, yr::TEXT, qtr::TEXT], to_json(t) FROM hpi_metro_all AS t
    UNION ALL SELECT 'mortgage_rates', [rate_month::TEXT], to_json(t) FROM mortgage_rates AS t
    UNION ALL SELECT 'msa_counties', [cbsa_code, msad_code, state_fips, county_fips]::TEXT[], to_json(t)
        FROM msa_counties AS t
), per_key AS (
    SELECT table_name, list_count(key) = len(key) AS is_whole, count(*) AS copies, count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY table_name, key
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(if(is_whole, 0, copies))::BIGINT AS null_key_rows,
    count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
    sum(if(is_whole, copies - 1, 0))::BIGINT AS surplus_rows,
    count(*) FILTER (is_whole AND variants > 1) AS conflicting_keys
FROM per_key
GROUP BY table_name

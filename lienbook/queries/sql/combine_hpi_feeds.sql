-- The usable quarters of all four house-price feeds.
SELECT *
FROM (
    SELECT 0::BIGINT AS hpi_index_id, division AS name, yr, qtr, index_po_not_seasonally_adjusted AS index_nsa,
        'National' AS type
    FROM hpi_national
    WHERE division = 'USA'
    UNION ALL
    SELECT dense_rank() OVER (ORDER BY state), state, yr, qtr, index_nsa, 'State' FROM hpi_state
    UNION ALL
    SELECT cbsa, metro_name, yr, qtr, index_nsa, 'MSA Purchase Only' FROM hpi_metro_purchase
    UNION ALL
    SELECT cbsa, metro_name, yr, qtr, try_cast(regexp_extract(index_nsa, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE),
        'MSA Purchase and Refi'
    FROM hpi_metro_all ANTI JOIN hpi_metro_purchase USING (cbsa)
)
WHERE qtr BETWEEN 1 AND 4 AND index_nsa > 0 AND isfinite(index_nsa)

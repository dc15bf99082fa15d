-- Each index as its earliest quarter names it.
-- needs: combine_hpi_feeds
SELECT hpi_index_id, name, type, make_date(yr, 3 * qtr, 1) AS first_date
FROM combine_hpi_feeds
QUALIFY row_number() OVER (PARTITION BY hpi_index_id ORDER BY yr, qtr, name, type) = 1

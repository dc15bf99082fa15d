-- Every month's level, linear in logarithms between the nearest quarters on either side.
-- needs: combine_hpi_feeds
WITH knots AS (
    SELECT hpi_index_id, make_date(yr, 3 * qtr, 1) AS date, {'dated': date, 'level': avg(ln(index_nsa))} AS knot
    FROM combine_hpi_feeds
    GROUP BY hpi_index_id, date
), months AS (
    SELECT hpi_index_id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM knots
    GROUP BY hpi_index_id
), flanked AS (
    SELECT hpi_index_id, date,
        last_value(knot IGNORE NULLS) OVER (PARTITION BY hpi_index_id ORDER BY date) AS earlier,
        last_value(knot IGNORE NULLS) OVER (PARTITION BY hpi_index_id ORDER BY date DESC) AS later
    FROM months LEFT JOIN knots USING (hpi_index_id, date)
)
SELECT hpi_index_id, date,
    exp(earlier.level + (later.level - earlier.level)
        * date_diff('month', earlier.dated, date) / greatest(date_diff('month', earlier.dated, later.dated), 1)) AS hpi
FROM flanked

-- needs: hpi_index_catalog, monthly_hpi, bubble_loans
WITH falls AS (
    SELECT hpi_index_id, 1 - hpi / max(hpi) OVER (PARTITION BY hpi_index_id ORDER BY date) AS fall FROM monthly_hpi
), worst AS (
    SELECT hpi_index_id, max(fall) AS worst_fall FROM falls GROUP BY ALL
)
SELECT hpi_index_id, name, worst_fall, count(agency_id) AS loan_count,
    ifnull(sum(defaulted_upb), 0) / nullif(sum(original_upb), 0) AS default_rate
FROM hpi_index_catalog JOIN worst USING (hpi_index_id) LEFT JOIN bubble_loans USING (hpi_index_id)
GROUP BY ALL

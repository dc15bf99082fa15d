-- needs: defaults_by_state
WITH members AS (
    SELECT property_state,
        concat_ws(
            ',',
            '"hc-key":' || to_json('us-' || lower(property_state)),
            '"value":' || regexp_replace(round(default_rate::DECIMAL(30, 14), 4)::TEXT, '\.?0*$', '')
        ) AS body
    FROM defaults_by_state
    WHERE property_state IS NOT NULL
)
SELECT concat('[', string_agg('{' || body || '}', ',' ORDER BY property_state), ']') AS json_text, count(*) AS entries
FROM members

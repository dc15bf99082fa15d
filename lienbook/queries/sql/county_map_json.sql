-- needs: county_default_rates
WITH members AS (
    SELECT *,
        concat_ws(
            ',',
            '"hc-key":' || to_json(printf('us-%s-%03d', state, county_fips)),
            '"value":' || regexp_replace(round(default_rate::DECIMAL(30, 14), 4)::TEXT, '\.?0*$', ''),
            '"msa_name":' || to_json(msa_name)
        ) AS body
    FROM county_default_rates
)
SELECT state,
    concat('[', string_agg('{' || body || '}', ',' ORDER BY county, county_fips, msa_name, default_rate), ']')
        AS json_text,
    count(body) AS entries
FROM (VALUES ('ca'), ('fl')) AS wanted (state) LEFT JOIN members USING (state)
GROUP BY state

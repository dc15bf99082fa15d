-- The layouts are taken from the staged tables' own columns, so that they check the library's lists of fields.
-- needs: split_lines
WITH described AS (
    SELECT 'fannie_acquisitions' AS layout, row_number() OVER () AS place, * FROM (DESCRIBE fannie_acquisitions)
    UNION ALL SELECT 'fannie_performance', row_number() OVER () - 1, * FROM (DESCRIBE fannie_performance)
    UNION ALL SELECT 'fannie_harp_mapping', row_number() OVER (), * FROM (DESCRIBE fannie_harp_mapping)
    UNION ALL SELECT 'freddie_originations', row_number() OVER (), * FROM (DESCRIBE freddie_originations)
    UNION ALL SELECT 'freddie_quarterly_originations', row_number() OVER (), * FROM (DESCRIBE freddie_originations)
        WHERE column_name != 'pre_harp_loan_sequence_number'
    UNION ALL SELECT 'freddie_performance', row_number() OVER () - 1, * FROM (DESCRIBE freddie_performance)
), checked AS (
    SELECT line_id, file_path, line_text, len(fields) AS found, place, column_name, fields[place] AS field,
        field IS NULL AND (role = 'mapping' OR column_name IN ('loan_sequence_number', 'reporting_period'))
            AS is_missing,
        field IS NOT NULL AND CASE
            WHEN column_type IN ('INTEGER', 'BIGINT') THEN NOT regexp_full_match(field, ' *-?\d{1,9} *')
            WHEN column_type = 'DECIMAL(7,3)'
                THEN try_cast(regexp_extract(field, '^ *-?\d+(\.\d+)? *$') AS DECIMAL(7, 3)) IS NULL
            WHEN column_type = 'DECIMAL(14,2)'
                THEN try_cast(regexp_extract(field, '^ *-?\d+(\.\d+)? *$') AS DECIMAL(14, 2)) IS NULL
            WHEN column_type = 'DATE' AND agency_id = 0
                THEN try_strptime(regexp_extract(field, '^\d\d?/\d\d?/[1-9]\d{3}$'), '%m/%d/%Y') IS NULL
            WHEN column_type = 'DATE' THEN try_strptime(regexp_extract(field, '^[1-9]\d{5}$'), '%Y%m') IS NULL
        END AS is_bad
    FROM split_lines JOIN described USING (layout)
    WHERE column_name NOT IN ('record_id', 'batch')
), judged AS (
    SELECT line_id, file_path, line_text,
        CASE
            WHEN found != count(*) THEN ['field_count', NULL]
            WHEN bool_or(is_bad) THEN ['bad_value', arg_min(column_name, place) FILTER (is_bad)]
            WHEN bool_or(is_missing) THEN ['missing_key', arg_min(column_name, place) FILTER (is_missing)]
        END AS verdict
    FROM checked
    GROUP BY line_id, file_path, line_text, found
)
SELECT line_id, file_path, line_text, verdict[1] AS reason, verdict[2] AS field_name
FROM judged
WHERE verdict IS NOT NULL

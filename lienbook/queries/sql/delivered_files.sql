-- The recognised files: those whose path equals one that is built from the year and quarter in its folder name.
WITH dated AS (
    SELECT DISTINCT file_path,
        regexp_extract(file_path, '^fannie/(\d{4}Q[1-4])/', 1) AS yq,
        regexp_extract(file_path, '^freddie/historical_data1_(Q[1-4]\d{4})/', 1) AS qy
    FROM delivery_lines
)
SELECT file_path, agency_id, batch, role, layout
FROM dated, LATERAL (
    VALUES
        (format('fannie/{0}/Acquisition_{0}.txt', yq), 0, yq, 'loan', 'fannie_acquisitions'),
        (format('fannie/{0}/Performance_{0}.txt', yq), 0, yq, 'monthly', 'fannie_performance'),
        ('fannie/HARP_Files/Acquisition_HARP.txt', 0, 'HARP', 'loan', 'fannie_acquisitions'),
        ('fannie/HARP_Files/Performance_HARP.txt', 0, 'HARP', 'monthly', 'fannie_performance'),
        ('fannie/HARP_Files/Loan_Mapping.txt', 0, 'HARP', 'mapping', 'fannie_harp_mapping'),
        (format('freddie/historical_data1_{0}/historical_data1_{0}.txt', qy),
            1, qy[3:] || qy[:2], 'loan', 'freddie_quarterly_originations'),
        (format('freddie/historical_data1_{0}/historical_data1_time_{0}.txt', qy),
            1, qy[3:] || qy[:2], 'monthly', 'freddie_performance'),
        ('freddie/harp_historical_data1/harp_historical_data1.txt', 1, 'HARP', 'loan', 'freddie_originations'),
        ('freddie/harp_historical_data1/harp_historical_data1_time.txt', 1, 'HARP', 'monthly', 'freddie_performance')
) AS known (path, agency_id, batch, role, layout)
WHERE path = file_path AND batch != ''

-- needs: split_lines
SELECT agency_id, batch, min(file_path) FILTER (role = 'loan') AS loan_file,
    min(file_path) FILTER (role = 'monthly') AS monthly_file,
    count(*) FILTER (role = 'loan') AS loan_lines, count(*) FILTER (role = 'monthly') AS monthly_lines,
    loan_lines > 0 AND monthly_lines > 0 AND (agency_id = 1 OR batch != 'HARP' OR bool_or(role = 'mapping')) AS complete
FROM split_lines
GROUP BY agency_id, batch

-- The lines of recognised files, cut into fields; an empty field is null.
-- needs: delivered_files
SELECT *, [nullif(piece, '') FOR piece IN split(line_text, if(role = 'mapping', ',', '|'))] AS fields
FROM delivery_lines JOIN delivered_files USING (file_path)

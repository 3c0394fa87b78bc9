-- The lines of the quarantine files that are JSON objects.
SELECT file_name, line_no, try_cast(line_text AS JSON) AS entry
FROM quarantine_lines
WHERE json_type(entry) = 'OBJECT'

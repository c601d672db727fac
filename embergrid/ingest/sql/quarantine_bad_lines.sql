SELECT line_id, file_path, reason, line_text
FROM checked_lines
WHERE reason IS NOT NULL

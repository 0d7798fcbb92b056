-- The rows of update sheets.
SELECT * FROM template_row
WHERE contains(file_path, 'update') AND NOT contains(file_path, 'create')

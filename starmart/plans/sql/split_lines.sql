-- The lines that are not blank, with their unquoted fields and those of their file's header.
WITH split AS (
    SELECT *,
           regexp_extract_all(chr(9) || line_text, '\t("(?:[^"]|"")*"?[^\t]*|[^\t]*)', 1) AS raw_fields,
           list_transform(raw_fields, lambda field: nullif(
               if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')) AS fields
    FROM export_lines
    WHERE regexp_matches(line_text, '[^ \t]')
)
SELECT *, row_number() OVER in_file = 1 AS is_header, first(fields) OVER in_file AS header
FROM split
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)

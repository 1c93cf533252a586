SELECT file_name, line_no,
       CASE WHEN regexp_full_match(raw_fields[-1], '"([^"]|"")*') THEN 'unclosed_quote'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason,
       len(fields)::INT AS field_count, len(header)::INT AS header_count, line_text
FROM ${split_lines}
WHERE NOT is_header AND reason IS NOT NULL

-- The non-empty lines of the CSV files, split into unquoted fields.
SELECT
    source_file,
    line_no,
    [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
     FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM (
    SELECT
        *,
        CASE WHEN line_no = min(line_no) OVER (PARTITION BY source_file)
             THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS line
    FROM trip_csv_lines
    WHERE source_file LIKE '%.csv' AND line_text <> ''
)

-- uses: cleaned_lines
SELECT * EXCLUDE (line_no) FROM cleaned_lines

-- What became of each file's data lines.
-- uses: checked_lines
SELECT feed, file_name, count(*) FILTER (reason IS NULL) AS rows_loaded,
    count(*) FILTER (reason = 'field_count') AS field_count_lines,
    count(*) FILTER (reason = 'bad_integer') AS bad_integer_lines,
    count(*) FILTER (reason = 'bad_date') AS bad_date_lines, count(*) FILTER (reason = 'too_long') AS too_long_lines
FROM checked_lines
GROUP BY ALL

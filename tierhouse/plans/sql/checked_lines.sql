-- Every data line with its fields, empty ones as null, and its first fault.
-- uses: declared_columns
WITH lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS parts
    FROM source_csv_lines
    WHERE line_no > 1 AND line_text NOT IN ('', chr(13))
), cells AS (
    SELECT lines.*, position, name, parts[position] AS cell,
        CASE
            WHEN len(parts) <> width THEN 1
            WHEN cell = '' THEN NULL
            WHEN type IN ('int', 'bigint') THEN IF(
                regexp_full_match(cell, '[+-]?[0-9]+')
                    AND IF(type = 'int', try_cast(cell AS INT), try_cast(cell AS BIGINT)) IS NOT NULL, NULL, 2)
            WHEN type = 'date' THEN IF(
                regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL, NULL, 3)
            WHEN length(cell) > try_cast(type AS INT) THEN 4
        END AS fault
    FROM lines JOIN declared_columns USING (feed)
)
SELECT feed, file_name, line_no, line_text,
    ['field_count', 'bad_integer', 'bad_date', 'too_long'][min(fault)] AS reason,
    IF(min(fault) > 1, first(name ORDER BY fault, position), NULL) AS bad_column,
    list(nullif(cell, '') ORDER BY position) AS f
FROM cells
GROUP BY feed, file_name, line_no, line_text

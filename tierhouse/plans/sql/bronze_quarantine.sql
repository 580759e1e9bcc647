-- The bad data lines.
-- uses: checked_lines
SELECT * EXCLUDE (f) FROM checked_lines WHERE reason IS NOT NULL

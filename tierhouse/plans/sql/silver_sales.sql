-- The cleaned sales lines of the full extract.
-- uses: sales_records
SELECT * EXCLUDE (extract_dt, raw) FROM sales_records WHERE extract_dt IS NULL

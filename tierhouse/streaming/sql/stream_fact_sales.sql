-- The keyed lines of all daily extracts.
-- uses: fact_records
SELECT * EXCLUDE (sls_cust_id) FROM fact_records WHERE extract_dt IS NOT NULL

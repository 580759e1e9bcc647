-- All product versions with their validity intervals.
-- uses: closed_products
SELECT * EXCLUDE (source_end_dt, prd_key) FROM closed_products

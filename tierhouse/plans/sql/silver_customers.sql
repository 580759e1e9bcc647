-- The newest record of each customer id.
-- uses: customer_records
SELECT * EXCLUDE (extract_dt)
FROM customer_records
WHERE extract_dt IS NULL AND cst_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
)

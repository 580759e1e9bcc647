-- The customer records that silver doesn't keep.
-- uses: silver_customers
SELECT dropped.*,
    CASE
        WHEN dropped.cst_id IS NULL THEN 'null_id'
        WHEN dropped IS NOT DISTINCT FROM kept THEN 'repeat'
        WHEN dropped.cst_create_date IS NOT DISTINCT FROM kept.cst_create_date THEN 'tie'
        ELSE 'older'
    END AS reason,
    kept.cst_create_date AS kept_date
FROM (SELECT * EXCLUDE (extract_dt) FROM customer_records WHERE extract_dt IS NULL EXCEPT ALL FROM silver_customers) dropped
LEFT JOIN silver_customers kept ON kept.cst_id = dropped.cst_id

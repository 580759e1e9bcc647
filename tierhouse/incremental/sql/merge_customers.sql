-- Each customer's winning record among the stored one and the updates.
-- uses: silver_customers
WITH winners AS (
    SELECT * EXCLUDE (extract_dt)
    FROM customer_records
    WHERE cst_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC, extract_dt DESC, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
    )
)
SELECT winners.*,
    IF(kept.cst_id IS NULL, 'inserted', IF(winners IS DISTINCT FROM kept, 'updated', 'unchanged')) AS action
FROM winners LEFT JOIN silver_customers kept ON kept.cst_id = winners.cst_id

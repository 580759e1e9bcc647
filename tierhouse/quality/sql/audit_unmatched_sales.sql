-- Sales lines without a customer or a current product, by cause.
-- uses: silver_sales, silver_customers, silver_products
WITH numbers AS (
    SELECT sls_prd_key FROM silver_products WHERE prd_end_dt IS NULL
), unmatched AS (
    SELECT 'customer' AS dimension, sls_cust_id::VARCHAR AS key, sls_sales,
        CASE
            WHEN sls_cust_id IS NULL THEN 'missing'
            WHEN sls_cust_id IN (SELECT cst_id FROM crm_cust_updates) THEN 'arrives_later'
            ELSE 'unknown'
        END AS cause
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL
    SELECT 'product', sls_prd_key, sls_sales,
        CASE
            WHEN sls_prd_key IS NULL THEN 'missing'
            WHEN upper(trim(sls_prd_key, ' ')) IN (FROM numbers) THEN 'misspelled'
            WHEN sls_prd_key IN (SELECT substr(trim(prd_key, ' '), 7) FROM crm_prd_updates) THEN 'arrives_later'
            ELSE 'unknown'
        END
    FROM silver_sales ANTI JOIN numbers USING (sls_prd_key)
)
SELECT dimension, cause, count(DISTINCT key) AS key_count, count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS total_sales
FROM unmatched
GROUP BY dimension, cause

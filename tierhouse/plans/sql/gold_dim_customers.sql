-- The customer dimension.
-- uses: silver_customers, silver_erp_customers, silver_erp_locations
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birth_date NULLS FIRST) AS customer_key, *
FROM (
    SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
        cntry AS country, cst_marital_status AS marital_status, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
        bdate AS birth_date, cst_create_date AS create_date
    FROM silver_customers
    LEFT JOIN silver_erp_customers person ON person.cid = cst_key
    LEFT JOIN silver_erp_locations place ON place.cid = cst_key
)

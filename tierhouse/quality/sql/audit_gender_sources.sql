-- Pairings of CRM and ERP gender.
-- uses: silver_customers, silver_erp_customers
SELECT cst_gndr AS crm_gender, gen AS erp_gender, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
    CASE WHEN cst_gndr <> 'n/a' THEN 'crm' WHEN gen <> 'n/a' THEN 'erp' ELSE 'none' END AS source,
    (upper(nullif(cst_gndr, 'n/a')) <> upper(trim(nullif(gen, 'n/a'), ' '))) IS TRUE AS conflict,
    count(*) AS pair_count
FROM silver_customers LEFT JOIN silver_erp_customers ON cid = cst_key
GROUP BY ALL

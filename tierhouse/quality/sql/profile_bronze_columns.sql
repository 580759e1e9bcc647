-- Statistics of every bronze column.
-- uses: declared_columns
WITH cells AS (
    SELECT 'crm_cust_info' AS feed, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info) ON COLUMNS(*))
    UNION ALL SELECT 'crm_prd_info', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_sales_details', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details) ON COLUMNS(*))
    UNION ALL SELECT 'erp_cust_az12', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12) ON COLUMNS(*))
    UNION ALL SELECT 'erp_loc_a101', * FROM (UNPIVOT erp_loc_a101 ON COLUMNS(*))
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (UNPIVOT erp_px_cat_g1v2 ON COLUMNS(*))
), sizes(feed, row_count) AS (
    SELECT 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
), typed AS (
    SELECT *, type NOT IN ('int', 'bigint', 'date') AS is_text, IF(type LIKE '%int', value::BIGINT, NULL) AS number
    FROM declared_columns JOIN sizes USING (feed) LEFT JOIN cells USING (feed, name)
)
SELECT feed AS table_name, name AS column_name, row_count, row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    ifnull(min(number)::VARCHAR, min(value)) AS min_value, ifnull(max(number)::VARCHAR, max(value)) AS max_value,
    IF(is_text, count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS blank_count,
    IF(is_text, count(*) FILTER (regexp_matches(value, '^ +[^ ]|[^ ] +$')), NULL) AS padded_count,
    IF(is_text, max(length(value)), NULL)::INT AS max_length
FROM typed
GROUP BY feed, name, row_count, is_text

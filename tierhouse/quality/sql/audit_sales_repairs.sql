-- What each sales rule touched.
-- uses: sales_records
WITH lines AS (FROM sales_records WHERE extract_dt IS NULL), cells(column_name, before, nulled, change, expected) AS (
    SELECT 'sls_order_dt', raw.sls_order_dt, sls_order_dt IS NULL, NULL::BIGINT, NULL::BIGINT FROM lines
    UNION ALL SELECT 'sls_ship_dt', raw.sls_ship_dt, sls_ship_dt IS NULL, NULL, NULL FROM lines
    UNION ALL SELECT 'sls_due_dt', raw.sls_due_dt, sls_due_dt IS NULL, NULL, NULL FROM lines
    UNION ALL
    SELECT 'sls_sales', raw.sls_sales, sls_sales IS NULL, ifnull(sls_sales, 0) - ifnull(raw.sls_sales, 0),
        sls_quantity * abs(raw.sls_price::BIGINT)
    FROM lines
    UNION ALL
    SELECT 'sls_price', raw.sls_price, sls_price IS NULL, ifnull(sls_price, 0) - ifnull(raw.sls_price, 0), NULL FROM lines
), caused AS (
    SELECT *,
        CASE
            WHEN before IS NULL THEN 'missing'
            WHEN before = 0 THEN 'zero'
            WHEN column_name LIKE '%dt' THEN IF(length(before::VARCHAR) <> 8, 'wrong_length', IF(nulled, 'impossible', NULL))
            WHEN before < 0 THEN 'negative'
            WHEN before <> expected THEN 'mismatch'
        END AS cause
    FROM cells
)
SELECT column_name, cause, count(*) AS row_count, count(*) FILTER (nulled) AS null_after, sum(change)::BIGINT AS net_change
FROM caused
WHERE cause IS NOT NULL
GROUP BY ALL

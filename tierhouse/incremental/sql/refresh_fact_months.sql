-- Each month of the fact before and after the updates.
-- uses: fact_records
SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (before) AS rows_before, count(*) FILTER (after) AS rows_after,
    ifnull(sum(sales) FILTER (before), 0)::BIGINT AS sales_before,
    ifnull(sum(sales) FILTER (after), 0)::BIGINT AS sales_after, bool_or(before <> after) AS rewritten
FROM (
    SELECT *, extract_dt IS NULL AS before,
        order_number IS NULL OR extract_dt IS NOT DISTINCT FROM max(extract_dt) OVER (PARTITION BY order_number) AS after
    FROM fact_records
)
WHERE before OR after
GROUP BY ALL

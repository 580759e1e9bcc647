-- Implausible integer dates.
SELECT name AS column_name, nullif(value, 0) AS raw_value, count(*) AS row_count
FROM (UNPIVOT (SELECT COLUMNS('_dt$') FROM crm_sales_details) ON COLUMNS(*))
WHERE value NOT BETWEEN 19000101 AND 20500101
GROUP BY ALL

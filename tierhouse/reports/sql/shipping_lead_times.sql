-- Days from order to shipment per country and month.
-- uses: star_rows
SELECT country, order_month, count(*) AS line_count, avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    count(*) FILTER (ship_date > due_date) AS shipped_after_due
FROM (SELECT *, (ship_date - order_date)::INT AS days FROM star_rows)
WHERE days >= 0
GROUP BY country, order_month

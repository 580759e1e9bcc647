-- Sales by year, country and category with all subtotals.
-- uses: star_rows
SELECT grouping(order_year, country, category)::INT AS level, order_year, country, category, count(*) AS line_count,
    count(DISTINCT order_number) AS order_count, ifnull(sum(sales), 0)::BIGINT AS total_sales,
    ifnull(sum(quantity), 0)::BIGINT AS total_quantity
FROM star_rows
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0

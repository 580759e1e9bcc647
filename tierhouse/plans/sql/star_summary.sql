-- Lines, buyers, sales and units by year and the main attributes.
-- uses: star_rows
SELECT order_year, country, gender, category, product_line, count(*) AS line_count,
    count(DISTINCT customer_key) AS customer_count, ifnull(sum(sales), 0)::BIGINT AS total_sales,
    ifnull(sum(quantity), 0)::BIGINT AS total_quantity
FROM star_rows
GROUP BY ALL

-- The five best sellers per country and category.
-- uses: star_rows
SELECT country, category, (row_number() OVER (market ORDER BY total_sales DESC, product_key))::INT AS sales_rank,
    product_key, product_number, product_name, total_sales, total_sales / nullif(sum(total_sales) OVER market, 0) AS share
FROM (
    SELECT country, category, product_key, product_number, product_name, ifnull(sum(sales), 0)::BIGINT AS total_sales
    FROM star_rows
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country, category)
QUALIFY sales_rank <= 5

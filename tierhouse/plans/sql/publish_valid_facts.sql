-- Fact rows by the first rule that they break.
-- uses: gold_fact_sales
SELECT
    CASE
        WHEN customer_key IS NULL THEN 'no_customer'
        WHEN product_key IS NULL THEN 'no_product'
        WHEN order_date IS NULL THEN 'no_order_date'
        WHEN order_date > least(ship_date, due_date) THEN 'date_order'
        WHEN sales > 0 AND quantity > 0 AND price > 0 AND sales = quantity * price THEN 'published'
        ELSE 'bad_amount'
    END AS outcome,
    year(order_date)::INT AS order_year, count(*) AS row_count, ifnull(sum(sales), 0)::BIGINT AS total_sales
FROM gold_fact_sales
GROUP BY ALL

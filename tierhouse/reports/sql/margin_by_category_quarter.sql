-- Quarterly margin per category.
-- uses: sales_at_product_version
SELECT category_id, date_trunc('quarter', order_date)::DATE AS order_quarter, count(*) AS line_count,
    sum(sales)::BIGINT AS total_sales, sum(quantity::BIGINT * unit_cost)::BIGINT AS total_cost,
    total_sales - total_cost AS total_margin, total_margin / nullif(total_sales, 0) AS margin_rate,
    count(*) FILTER (margin < 0) AS loss_lines
FROM sales_at_product_version
WHERE margin IS NOT NULL
GROUP BY category_id, order_quarter

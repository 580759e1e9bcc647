-- The wide sales table.
-- uses: star_rows
SELECT order_number, order_date, order_year, customer_number, country, gender, marital_status, product_number,
    product_name, category, subcategory, product_line, sales, quantity, price
FROM star_rows

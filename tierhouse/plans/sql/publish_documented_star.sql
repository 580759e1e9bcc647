-- The fact under its documented names, with a renamed column of each dimension.
-- uses: star_rows
SELECT order_number, product_key, customer_key, order_date, ship_date AS shipping_date, due_date,
    sales AS sales_amount, quantity, price, birth_date AS birthdate, maintenance AS maintenance_required
FROM star_rows

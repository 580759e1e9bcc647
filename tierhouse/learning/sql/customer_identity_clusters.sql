-- Customer ids with the smallest id that they can reach.
-- uses: gold_dim_customers
WITH RECURSIVE links AS (
    SELECT customer_id, [customer_number] AS link FROM gold_dim_customers WHERE trim(customer_number, ' ') <> ''
    UNION
    SELECT customer_id, [first_name, last_name, birth_date::VARCHAR]
    FROM gold_dim_customers
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND birth_date IS NOT NULL
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM gold_dim_customers
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached JOIN links a ON a.customer_id = other JOIN links b ON b.link = a.link
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL

-- Each category's change in sales on the year before, by cause.
-- uses: star_rows
WITH yearly AS (
    SELECT product_key, category, order_year, ifnull(sum(sales), 0) AS s, ifnull(sum(quantity), 0) AS q
    FROM star_rows WHERE order_year IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT coalesce(a.order_year, b.order_year + 1) AS order_year, coalesce(a.category, b.category) AS category,
        ifnull(a.s, 0) AS s, ifnull(b.s, 0) AS s0, a.q, b.q AS q0,
        CASE WHEN coalesce(a.product_key, b.product_key) IS NULL THEN 'other' WHEN b.s IS NULL THEN 'new'
            WHEN a.s IS NULL THEN 'lost' WHEN a.q <= 0 OR b.q <= 0 THEN 'other' ELSE 'both' END AS cause
    FROM yearly a FULL JOIN yearly b
        ON a.product_key IS NOT DISTINCT FROM b.product_key AND a.order_year = b.order_year + 1
)
SELECT order_year, category, sum(s)::BIGINT AS total_sales, sum(s0)::BIGINT AS prior_year_sales,
    sum(IF(cause = 'both', s - s0 - (q - q0) * s0 // q0, 0))::BIGINT AS price_effect,
    sum(IF(cause = 'both', (q - q0) * s0 // q0, 0))::BIGINT AS volume_effect,
    sum(IF(cause = 'new', s - s0, 0))::BIGINT AS new_effect,
    sum(IF(cause = 'lost', s - s0, 0))::BIGINT AS lost_effect,
    sum(IF(cause = 'other', s - s0, 0))::BIGINT AS other_effect
FROM compared WHERE order_year IN (SELECT order_year FROM yearly)
GROUP BY ALL

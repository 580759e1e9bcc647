-- The total variation distance between each daily sales extract and the full one, over bands that double in width.
-- uses: sales_records
WITH cells AS (
    SELECT extract_dt, unnest(['amount', 'quantity', 'price', 'days_to_ship', 'days_to_pay']) AS measure,
        unnest([sls_sales, sls_quantity, sls_price, sls_ship_dt - sls_order_dt, sls_due_dt - sls_order_dt]) AS value
    FROM sales_records
), counts AS (
    SELECT extract_dt, measure, IF(value <= 0, 0, length(bin(value))) AS digits, count(*) AS n FROM cells GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY extract_dt, measure) AS share FROM counts
)
SELECT day.extract_dt, day.measure, sum(day.n)::BIGINT AS line_count,
    round(sum(greatest(day.share - coalesce(usual.share, 0), 0)::DECIMAL(13, 12)), 4)::DOUBLE AS distance,
    distance > sqrt(count(*) / sum(day.n)) / 2 + 0.1 AS drifted
FROM (FROM shares WHERE extract_dt IS NOT NULL) AS day
LEFT JOIN (FROM shares WHERE extract_dt IS NULL) AS usual
    ON usual.measure = day.measure AND usual.digits IS NOT DISTINCT FROM day.digits
GROUP BY day.extract_dt, day.measure

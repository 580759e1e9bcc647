-- Each customer's changes as intervals.
-- uses: customer_records
WITH daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM customer_records
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY extract_dt DESC, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
    )
), changes AS (
    FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER timeline)::INT AS version_no, cst_key, cst_firstname, cst_lastname, cst_marital_status,
    cst_gndr, cst_create_date AS valid_from, lead(cst_create_date) OVER timeline - 1 AS valid_to,
    lead(cst_create_date) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY cst_id ORDER BY cst_create_date)

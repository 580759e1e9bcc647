-- The category map with its audit columns.
SELECT *, TIMESTAMP '2026-01-01' AS dwh_create_date, NULL::TIMESTAMP AS dwh_update_date FROM erp_px_cat_g1v2

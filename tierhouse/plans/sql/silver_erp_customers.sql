-- The ERP's customer attributes as of 2026-01-01.
SELECT regexp_replace(cid, '^NAS', '') AS cid, IF(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate,
    CASE upper(trim(ifnull(gen, ''), ' ')) WHEN '' THEN 'n/a' WHEN 'F' THEN 'Female' WHEN 'M' THEN 'MALE' ELSE gen END
        AS gen
FROM erp_cust_az12

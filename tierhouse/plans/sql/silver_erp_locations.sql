-- The ERP's countries in standard spelling.
SELECT translate(cid, '-', '') AS cid,
    CASE upper(country)
        WHEN '' THEN 'n/a'
        WHEN 'USA' THEN 'United States'
        WHEN 'US' THEN 'United States'
        WHEN 'UNITED STATES' THEN 'United States'
        WHEN 'DE' THEN 'Germany'
        WHEN 'GERMANY' THEN 'Germany'
        ELSE country
    END AS cntry
FROM (SELECT cid, trim(ifnull(cntry, ''), ' ') AS country FROM erp_loc_a101)

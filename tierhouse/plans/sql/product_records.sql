-- Every product record, cleaned but without a computed end; extract_dt is null for the full extract.
SELECT prd_id, translate(left(trim(prd_key, ' '), 5), '-', '_') AS cat_id, trim(prd_key, ' ')[7:] AS sls_prd_key,
    prd_nm, ifnull(prd_cost, 0) AS prd_cost,
    ifnull(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'n/a')
        AS prd_line,
    prd_start_dt, prd_end_dt AS source_end_dt, prd_key, extract_dt
FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_updates)

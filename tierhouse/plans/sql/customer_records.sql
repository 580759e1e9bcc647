-- Every customer record, cleaned; extract_dt is null for the full extract.
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
        AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
    cst_create_date, extract_dt
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_updates)

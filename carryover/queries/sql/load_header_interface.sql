-- uses: load_outcomes
SELECT header_interface_id, NULL::BIGINT AS group_id, 'PENDING' AS processing_status_code,
       'VENDOR' AS receipt_source_code, 'NEW' AS transaction_type, TIMESTAMP '2024-06-28 12:00:00' AS creation_date,
       created_by, vendor_num, vendor_id_r12 AS vendor_id, vendor_site_code, vendor_site_id_r12 AS vendor_site_id,
       ship_to_organization_id_r12 AS ship_to_organization_id, ship_to_location_code AS location_code,
       ship_to_location_id_r12 AS location_id, payment_terms_id_r12 AS payment_terms_id,
       employee_id_r12 AS employee_id, org_id_r12 AS org_id, COLUMNS('^(attribute\d+)_r12$') AS '\1'
FROM load_outcomes
WHERE record_type = 'header' AND outcome = 'written'

-- uses: load_outcomes
SELECT interface_transaction_id, header_interface_id, NULL::BIGINT AS group_id,
       'PENDING' AS processing_status_code, 'PENDING' AS transaction_status_code, 'VENDOR' AS receipt_source_code,
       'RECEIVE' AS transaction_type, 'DELIVER' AS auto_transact_code, 'PO' AS source_document_code,
       'BATCH' AS processing_mode_code, 'Y' AS validation_flag, TIMESTAMP '2024-06-28 12:00:00' AS transaction_date,
       TIMESTAMP '2024-06-28 12:00:00' AS expected_receipt_date, user_id_r12 AS created_by,
       shipment_line_id AS interface_source_line_id, receipt_quantity AS quantity, uom_r12 AS uom_code,
       destination_type_code, category_id_r12 AS category_id, employee_id_r12 AS employee_id,
       vendor_id_r12 AS vendor_id, vendor_site_id_r12 AS vendor_site_id,
       from_organization_id_r12 AS from_organization_id, to_organization_id_r12 AS to_organization_id,
       po_header_id_r12 AS po_header_id, po_line_id_r12 AS po_line_id,
       po_line_location_id_r12 AS po_line_location_id, po_distribution_id_r12 AS po_distribution_id,
       location_id_r12 AS location_id, location_id_r12 AS ship_to_location_id,
       location_id_r12 AS deliver_to_location_id, reason_id_r12 AS reason_id, org_id_r12 AS org_id,
       COLUMNS('^(attribute\d+)_r12_txn$') AS '\1'
FROM load_outcomes
WHERE record_type = 'line' AND outcome = 'written'

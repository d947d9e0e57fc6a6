-- uses: fresh_lines, extract_receipt_headers, shipment_headers
SELECT 'line' AS record_type, shipment_header_id, conversion_id, transaction_id, vendor_num, vendor_site_code,
       receipt_quantity, shipment_line.item_id, shipment_line.from_organization_id,
       shipment_line.to_organization_id, txn.destination_type_code,
       'new' AS process_status, 'Extract' AS process_stage, l.* EXCLUDE (line_id), t.* EXCLUDE (txn_id),
       po.line_attribute1_r12 AS attribute1_r12_txn, po.line_attribute2_r12 AS attribute2_r12_txn,
       po.line_attribute5_r12 AS attribute5_r12_txn, po.line_attribute6_r12 AS attribute6_r12_txn
FROM fresh_lines
JOIN (SELECT shipment_line_id AS line_id, COLUMNS('attribute.*') AS '\0_11i' FROM shipment_lines) l
    ON line_id = shipment_line_id
JOIN (SELECT DISTINCT transaction_id AS txn_id, COLUMNS('attribute.*') AS '\0_11i_txn' FROM transactions) t
    ON txn_id = transaction_id
UNION ALL BY NAME
SELECT 'header' AS record_type, conversion_id, vendor_num, vendor_site_code, process_status, process_stage, h.*
FROM extract_receipt_headers
JOIN (SELECT shipment_header_id, COLUMNS('attribute.*') AS '\0_11i' FROM shipment_headers) h
    USING (shipment_header_id)

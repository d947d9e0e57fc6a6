-- uses: staged, marked, gathered, line_candidates, header_candidates
WITH kept AS (
    SELECT * FROM staged ANTI JOIN marked USING (shipment_header_id)
), redone AS (
    SELECT po_header_id, po_line_id, po_line_location_id FROM staged SEMI JOIN marked USING (shipment_header_id)
), new_lines AS (
    SELECT *
    FROM line_candidates
    SEMI JOIN redone USING (po_header_id, po_line_id, po_line_location_id)
    WHERE transaction_id IN (
        SELECT max(transaction_id) FROM gathered WHERE NOT quarantined
        GROUP BY po_header_id, po_line_id, po_line_location_id
    )
), sites AS (
    SELECT shipment_header_id, vendor_site_code FROM new_lines
    UNION
    SELECT shipment_header_id, vendor_site_code FROM kept WHERE record_type = 'line'
), new_headers AS (
    SELECT DISTINCT head, vendor_site_code
    FROM header_candidates
    SEMI JOIN redone USING (po_header_id, po_line_id, po_line_location_id)
    JOIN sites ON sites.shipment_header_id = head.shipment_header_id
)
SELECT record_type, row_id AS old_row_id, shipment_header_id, conversion_id, transaction_id, vendor_site_code,
       receipt_quantity, process_status
FROM kept
UNION ALL
SELECT 'line', NULL, shipment_header_id, conversion_id, transaction_id, vendor_site_code, receipt_quantity, 'new'
FROM new_lines
UNION ALL
SELECT 'header', NULL, head.shipment_header_id, head.conversion_id, NULL, vendor_site_code, NULL, 'new'
FROM new_headers

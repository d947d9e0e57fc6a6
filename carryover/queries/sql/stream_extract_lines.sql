-- uses: extract_receipt_lines
SELECT DISTINCT po_header_id, po_line_id, po_line_location_id, transaction_id, shipment_header_id, shipment_line_id,
       transaction_date, vendor_num, employee_name, location_code, receipt_quantity, uom
FROM extract_receipt_lines

-- uses: fresh_lines
SELECT conversion_id, shipment_header_id, shipment_line_id, transaction_id, txn.transaction_date,
       po_header_id, po_line_id, po_line_location_id, po_number, po.line_num AS po_line_num, po.shipment_num,
       po_distribution_num, vendor_num, vendor_name, vendor_site_code, employee_number, employee_name,
       category, location_code, deliverto, reason_name, receipt_quantity, po.uom_code AS uom,
       'new' AS process_status, 'Extract' AS process_stage
FROM fresh_lines

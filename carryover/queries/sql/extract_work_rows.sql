-- uses: gathered
SELECT conversion_id, transaction_id, shipment_header_id, shipment_line_id,
       po_header_id, po_line_id, po_line_location_id, po_number, po_distribution_num, vendor_num, vendor_name,
       ship_to_location_code, payment_terms, employee_number, employee_name, receipt_quantity
FROM gathered
WHERE eligible AND NOT quarantined

-- uses: validate_headers
SELECT row_id, shipment_header_id, process_status, error_message, vendor_id_r12, vendor_site_id_r12,
       ship_to_location_id_r12, employee_id_r12, payment_terms_id_r12
FROM validate_headers

-- The header columns of each usable work row.
-- uses: gathered
SELECT eligible, po_header_id, po_line_id, po_line_location_id,
       {'shipment_header_id': shipment_header_id, 'conversion_id': conversion_id,
        'last_update_date': shipment.last_update_date, 'vendor_num': vendor_num, 'vendor_name': vendor_name,
        'ship_to_location_id': shipment_line.ship_to_location_id, 'ship_to_location_code': ship_to_location_code,
        'ship_to_organization_id': ship_to_organization_id, 'payment_terms': payment_terms,
        'employee_number': employee_number, 'employee_name': employee_name,
        'attribute9_11i': shipment.attribute9} AS head
FROM gathered
WHERE NOT quarantined

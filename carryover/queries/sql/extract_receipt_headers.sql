-- uses: header_candidates, fresh_lines
SELECT DISTINCT head.shipment_header_id, head.conversion_id, head.last_update_date, head.vendor_num,
       head.vendor_name, l.vendor_site_code, head.ship_to_location_id, head.ship_to_location_code,
       head.ship_to_organization_id, head.payment_terms, head.employee_number, head.employee_name,
       head.attribute9_11i, 'new' AS process_status, 'Extract' AS process_stage
FROM header_candidates w
JOIN (SELECT DISTINCT shipment_header_id, vendor_site_code FROM fresh_lines) l
    ON l.shipment_header_id = head.shipment_header_id
WHERE w.eligible

-- uses: run_facts, lookup_vendor, lookup_vendor_site, lookup_location, lookup_employee, lookup_payment_terms
SELECT row_id, shipment_header_id, if(text = '', 'validated', 'validation error') AS process_status,
       'Validation' AS process_stage, nullif(left(text, 1000), '') AS error_message,
       * EXCLUDE (row_id, shipment_header_id, text)
FROM (
    SELECT row_id, shipment_header_id,
           concat(period_text, v.error_text, s.error_text, l.error_text, e.error_text, t.error_text) AS text,
           v.vendor_id_r12, s.vendor_site_id_r12, l.location_id_r12 AS ship_to_location_id_r12, e.employee_id_r12,
           t.payment_terms_id_r12,
           if(ship_to_organization_id IS NULL, ship_to_organization_id_r12, organization_id)
               AS ship_to_organization_id_r12,
           org_id AS org_id_r12, user_id AS created_by
    FROM staged_headers
    JOIN lookup_vendor v USING (row_id)
    JOIN lookup_vendor_site s USING (record_type, row_id)
    JOIN lookup_employee e USING (record_type, row_id)
    JOIN lookup_location l USING (row_id)
    JOIN lookup_payment_terms t USING (row_id), run_facts
    WHERE record_type = 'header' AND location_role = 'ship_to'
)

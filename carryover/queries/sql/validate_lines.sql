-- uses: validate_headers, lookup_category, lookup_reason, lookup_uom, check_already_loaded
WITH parents AS (
    SELECT shipment_header_id, count(*) AS headers, bool_or(v.process_status = 'validation error') AS failed
    FROM staged_headers
    LEFT JOIN validate_headers v USING (row_id, shipment_header_id)
    GROUP BY shipment_header_id
)
SELECT row_id, shipment_header_id, if(text = '', 'validated', 'validation error') AS process_status,
       'Validation' AS process_stage, nullif(left(text, 1000), '') AS error_message,
       * EXCLUDE (row_id, shipment_header_id, text)
FROM (
    SELECT row_id, shipment_header_id,
           CASE WHEN headers = 1 THEN concat(
               if(failed, ' Header Failed Validation |', ''), period_text, v.error_text, s.error_text, c.error_text,
               l.error_text, d.error_text, e.error_text, o.error_text, p.error_text, r.error_text, u.error_text,
               a.error_text
           ) ELSE 'Unexpected Error while setting header_interface_id' END AS text,
           v.vendor_id_r12, s.vendor_site_id_r12, c.category_id_r12, l.location_id_r12,
           d.location_id_r12 AS deliver_to_location_id_r12, e.employee_id_r12, o.po_header_id_r12,
           p.po_line_id_r12, p.po_line_location_id_r12, p.po_distribution_id_r12, r.reason_id_r12, u.uom_r12,
           if(from_organization_id IS NULL OR org_id IS NULL, from_organization_id_r12, organization_id)
               AS from_organization_id_r12,
           if(to_organization_id IS NULL, to_organization_id_r12, organization_id) AS to_organization_id_r12,
           org_id AS org_id_r12, user_id AS user_id_r12
    FROM staged_lines
    LEFT JOIN parents USING (shipment_header_id)
    JOIN lookup_vendor v USING (row_id)
    JOIN lookup_vendor_site s USING (record_type, row_id)
    JOIN lookup_employee e USING (record_type, row_id)
    JOIN lookup_category c USING (row_id)
    JOIN lookup_location l USING (row_id)
    JOIN lookup_location d USING (row_id)
    JOIN lookup_po_header o USING (row_id)
    JOIN lookup_po_line p USING (row_id)
    JOIN lookup_reason r USING (row_id)
    JOIN lookup_uom u USING (row_id)
    JOIN check_already_loaded a USING (row_id), run_facts
    WHERE record_type = 'line' AND l.location_role = 'location' AND d.location_role = 'deliver_to'
)

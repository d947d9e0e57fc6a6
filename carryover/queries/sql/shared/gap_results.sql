-- The missing and ambiguous master lookups of pending rows, with their gap and shipment.
-- uses: staged, lookup_vendor, lookup_vendor_site, lookup_location, lookup_employee, lookup_payment_terms
-- uses: lookup_category, lookup_uom, lookup_reason
WITH results (rule, record_type, row_id, outcome) AS (
    SELECT 'vendor', record_type, row_id, outcome FROM lookup_vendor
    UNION ALL SELECT 'vendor_site', record_type, row_id, outcome FROM lookup_vendor_site
    UNION ALL SELECT location_role, if(location_role = 'ship_to', 'header', 'line'), row_id, outcome
              FROM lookup_location
    UNION ALL SELECT 'employee', record_type, row_id, outcome FROM lookup_employee
    UNION ALL SELECT 'payment_terms', 'header', row_id, outcome FROM lookup_payment_terms
    UNION ALL SELECT 'category', 'line', row_id, outcome FROM lookup_category
    UNION ALL SELECT 'uom', 'line', row_id, outcome FROM lookup_uom
    UNION ALL SELECT 'reason', 'line', row_id, outcome FROM lookup_reason
)
SELECT shipment_header_id, outcome, if(rule IN ('ship_to', 'deliver_to'), 'location', rule) AS lookup,
       CASE rule WHEN 'vendor' THEN vendor_num WHEN 'vendor_site' THEN concat(vendor_num, '/', vendor_site_code)
            WHEN 'ship_to' THEN ship_to_location_code WHEN 'location' THEN location_code
            WHEN 'deliver_to' THEN deliverto WHEN 'employee' THEN employee_name
            WHEN 'payment_terms' THEN payment_terms WHEN 'category' THEN category WHEN 'uom' THEN uom
            ELSE reason_name END AS legacy_value
FROM results JOIN staged USING (record_type, row_id)
WHERE outcome IN ('missing', 'ambiguous')

-- uses: fresh_lines, header_candidates, staged
WITH new_lines AS (
    SELECT * FROM fresh_lines WHERE transaction_id NOT IN (SELECT transaction_id FROM staged_lines)
), sites AS (
    SELECT shipment_header_id, vendor_site_code FROM new_lines
    UNION
    SELECT shipment_header_id, vendor_site_code FROM staged WHERE record_type = 'line'
), new_headers AS (
    SELECT DISTINCT head, vendor_site_code
    FROM header_candidates
    JOIN sites ON sites.shipment_header_id = head.shipment_header_id
    WHERE eligible AND head.shipment_header_id NOT IN (SELECT shipment_header_id FROM staged_headers)
)
SELECT 'line' AS record_type, shipment_header_id, conversion_id, transaction_id, vendor_num, vendor_site_code,
       NULL AS ship_to_location_code, receipt_quantity
FROM new_lines
UNION ALL
SELECT 'header', head.shipment_header_id, head.conversion_id, NULL, head.vendor_num, vendor_site_code,
       head.ship_to_location_code, NULL
FROM new_headers

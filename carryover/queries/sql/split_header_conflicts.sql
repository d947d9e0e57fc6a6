-- uses: staged
SELECT shipment_header_id, count(*) AS header_rows, count(DISTINCT conversion_id) AS conversion_ids,
       (SELECT count(*) FROM staged_lines l WHERE l.shipment_header_id = staged.shipment_header_id) AS line_rows,
       coalesce(nullif(concat_ws(',',
           if(count(DISTINCT conversion_id) > 1, 'conversion_id', NULL),
           if(count(DISTINCT coalesce(vendor_num, '')) > 1, 'vendor_num', NULL),
           if(count(DISTINCT coalesce(vendor_site_code, '')) > 1, 'vendor_site_code', NULL),
           if(count(DISTINCT coalesce(ship_to_location_code, '')) > 1, 'ship_to_location_code', NULL),
           if(count(DISTINCT coalesce(payment_terms, '')) > 1, 'payment_terms', NULL),
           if(count(DISTINCT coalesce(employee_name, '')) > 1, 'employee_name', NULL)
       ), ''), 'none') AS differing_columns
FROM staged
WHERE record_type = 'header'
GROUP BY shipment_header_id
HAVING count(*) > 1

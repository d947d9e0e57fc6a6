-- uses: staged
WITH shipments AS (
    SELECT shipment_header_id,
           count(*) FILTER (record_type = 'line') AS line_rows,
           min(row_id) FILTER (record_type = 'header') AS first_row_id,
           NOT bool_and(coalesce(status IN ('new', 'validation error'), false)) AS held,
           count(DISTINCT content) FILTER (record_type = 'header') > 1 AS differs
    FROM (
        SELECT *, [vendor_num, vendor_name, vendor_site_code, ship_to_location_code, ship_to_organization_id::VARCHAR,
                   payment_terms, employee_number, employee_name, *COLUMNS('^attribute\d+_11i$')] AS content
        FROM staged
    )
    GROUP BY shipment_header_id
    HAVING count(*) FILTER (record_type = 'header') > 1
)
SELECT row_id, shipment_header_id,
       CASE WHEN held THEN 'held' WHEN differs THEN 'conflict' WHEN row_id = first_row_id THEN 'kept'
            ELSE 'removed' END AS action,
       if(held OR differs, NULL, first_row_id) AS kept_row_id,
       line_rows
FROM staged_headers JOIN shipments USING (shipment_header_id)

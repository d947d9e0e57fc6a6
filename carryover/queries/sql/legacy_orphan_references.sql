WITH ids AS (
    SELECT * FROM (
        SELECT 'legacy_transactions' AS table_name, transaction_id AS own_id, shipment_header_id, shipment_line_id,
               parent_transaction_id, po_line_location_id, vendor_id, vendor_site_id, employee_id, location_id,
               deliver_to_location_id, reason_id
        FROM legacy_transactions
        UNION ALL BY NAME
        SELECT 'legacy_shipment_headers' AS table_name, shipment_header_id AS own_id, vendor_id, vendor_site_id,
               payment_terms_id, employee_id
        FROM legacy_shipment_headers
        UNION ALL BY NAME
        SELECT 'legacy_shipment_lines' AS table_name, shipment_line_id AS own_id, shipment_header_id,
               ship_to_location_id, category_id, item_id
        FROM legacy_shipment_lines
    ) UNPIVOT (missing_id FOR column_name IN (* EXCLUDE (table_name, own_id)))
), known (column_name, missing_id) AS (
    SELECT 'shipment_header_id', shipment_header_id FROM legacy_shipment_headers
    UNION SELECT 'shipment_line_id', shipment_line_id FROM legacy_shipment_lines
    UNION SELECT 'parent_transaction_id', transaction_id FROM legacy_transactions
    UNION SELECT 'po_line_location_id', po_line_location_id FROM converted_po_lines
    UNION SELECT unnest(CASE kind
        WHEN 'person' THEN ['employee_id']
        WHEN 'terms' THEN ['payment_terms_id']
        WHEN 'location' THEN ['location_id', 'deliver_to_location_id', 'ship_to_location_id']
        ELSE [kind || '_id'] END), master_id FROM legacy_masters
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(own_id) AS first_id
FROM ids ANTI JOIN known USING (column_name, missing_id)
GROUP BY ALL

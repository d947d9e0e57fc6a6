-- Every staged row after the import's errors have been read back.
-- uses: staged, counting_errors
WITH messages AS (
    SELECT record_type, interface_id, if(record_type = 'header', interface_id, header_interface_id) AS parent_id,
           left(string_agg(DISTINCT error_message, ' |' ORDER BY error_message), 1000) AS text
    FROM counting_errors
    GROUP BY ALL
), own AS (
    SELECT s.record_type, row_id, shipment_header_id, header_interface_id, m.interface_id IS NOT NULL AS refused,
           if(refused, 'import error', process_status) AS own_status, if(refused, text, error_message) AS own_message
    FROM staged s
    LEFT JOIN messages m
        ON m.record_type = s.record_type AND m.parent_id = header_interface_id
        AND m.interface_id = if(s.record_type = 'header', header_interface_id, interface_transaction_id)
), failed AS (
    SELECT DISTINCT if(record_type = 'header', 'line', 'header') AS record_type, header_interface_id, true AS dragged
    FROM own
    WHERE lower(own_status) = 'import error'
)
SELECT record_type, row_id, shipment_header_id, refused, dragged IS NULL AND own_status = 'interfaced' AS imported,
       CASE WHEN dragged THEN 'import error' WHEN imported THEN 'success' ELSE own_status END AS process_status,
       CASE WHEN dragged THEN left(concat(own_message, CASE record_type
           WHEN 'header' THEN ' |Corresponding line(s) failed during import'
           ELSE ' |Corresponding header failed during import' END), 1000)
       ELSE own_message END AS error_message
FROM own
LEFT JOIN failed USING (record_type, header_interface_id)

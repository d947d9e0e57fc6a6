-- uses: receipts
WITH carried AS (
    SELECT DISTINCT ON (r.transaction_id)
           r.transaction_id, s.row_id, s.transaction_id AS staged_transaction_id, s.process_status,
           s.interface_transaction_id, s.shipment_line_id
    FROM receipts r
    LEFT JOIN staged_lines s ON s.transaction_id = r.transaction_id
        OR (s.transaction_id > r.transaction_id AND s.po_header_id = r.po_header_id AND s.po_line_id = r.po_line_id
            AND s.po_line_location_id = r.po_line_location_id)
    ORDER BY r.transaction_id, s.transaction_id, s.row_id
)
SELECT c.transaction_id,
       CASE WHEN row_id IS NULL THEN 'none' WHEN staged_transaction_id = c.transaction_id THEN 'own'
            ELSE 'later' END AS link,
       row_id AS staged_row_id, staged_transaction_id, nullif(c.process_status, '') AS process_status,
       group_id, nullif(processing_status_code, '') AS interface_status,
       count(t.transaction_id) AS target_rows, min(t.transaction_id) AS target_transaction_id
FROM carried c
LEFT JOIN interface_rows i ON i.record_type = 'line' AND i.interface_id = c.interface_transaction_id
LEFT JOIN target_receipts t ON t.transaction_type = 'RECEIVE' AND t.interface_source_line_id = c.shipment_line_id
GROUP BY ALL

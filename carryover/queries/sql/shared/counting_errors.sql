-- Import errors about a failed interface row, from that row's own batch.
-- uses: errors
SELECT e.*, i.header_interface_id, i.group_id
FROM errors e
JOIN interface_rows i ON i.record_type = e.record_type AND i.interface_id = e.interface_id AND i.group_id = e.batch_id
WHERE upper(i.processing_status_code) = 'ERROR'

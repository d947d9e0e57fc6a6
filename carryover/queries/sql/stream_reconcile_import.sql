-- uses: reconciled
SELECT record_type, row_id, shipment_header_id, error_message
FROM reconciled
WHERE lower(process_status) = 'import error'

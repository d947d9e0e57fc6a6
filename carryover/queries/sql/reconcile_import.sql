-- uses: reconciled
SELECT record_type, row_id, shipment_header_id, process_status, error_message FROM reconciled

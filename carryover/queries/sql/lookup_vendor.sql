-- uses: vendor_results
SELECT record_type, row_id, outcome, id AS vendor_id_r12, error_text FROM vendor_results WHERE pending

-- uses: site_results
SELECT record_type, row_id, outcome, id AS vendor_site_id_r12, error_text FROM site_results WHERE pending

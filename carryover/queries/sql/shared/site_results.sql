-- The vendor site lookup on every staged row.
-- uses: staged, new_masters, vendor_results, run_context
SELECT record_type, row_id, pending,
       CASE WHEN vendor IS NULL OR vendor_site_code IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN vendor_site_id_r12 WHEN 'found' THEN found END AS id,
       CASE WHEN outcome IN ('missing', 'ambiguous')
            THEN concat(' |Vendor with site code ', vendor_site_code, ' for vendor ', vendor_name, ' is not set up')
       END AS error_text
FROM staged
JOIN (SELECT record_type, row_id, id AS vendor FROM vendor_results) USING (record_type, row_id), LATERAL (
    SELECT count(*) AS n, max(master_id) AS found
    FROM new_masters SEMI JOIN run_context USING (org_id)
    WHERE kind = 'vendor_site' AND parent_id = vendor AND upper(code) = upper(vendor_site_code)
      AND (end_date IS NULL OR end_date > run_time)
)

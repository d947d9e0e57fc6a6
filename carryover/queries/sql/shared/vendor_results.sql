-- The vendor lookup on every staged row.
-- uses: staged, new_masters
SELECT record_type, row_id, pending,
       CASE WHEN vendor_num IS NULL OR vendor_name IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN vendor_id_r12 WHEN 'found' THEN found END AS id,
       CASE WHEN outcome IN ('missing', 'ambiguous')
            THEN concat(' |Vendor with name ', vendor_name, ' and number ', vendor_num, ' is not set up')
       END AS error_text
FROM staged, LATERAL (
    SELECT count(*) AS n, max(master_id) AS found
    FROM new_masters
    WHERE kind = 'vendor' AND code = vendor_num AND flag = 'Y'
      AND run_time BETWEEN coalesce(start_date, run_time) AND coalesce(end_date, run_time)
)

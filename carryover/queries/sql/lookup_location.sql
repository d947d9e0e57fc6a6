-- uses: staged, new_masters
WITH uses (location_role, row_id, label, legacy_code, stored_id) AS (
    SELECT 'ship_to', row_id, 'ship to location', ship_to_location_code, ship_to_location_id_r12
    FROM staged WHERE pending AND record_type = 'header'
    UNION ALL
    SELECT 'location', row_id, 'Location', location_code, location_id_r12
    FROM staged WHERE pending AND record_type = 'line'
    UNION ALL
    SELECT 'deliver_to', row_id, 'deliver to location', deliverto, deliver_to_location_id_r12
    FROM staged WHERE pending AND record_type = 'line'
)
SELECT location_role, row_id,
       CASE WHEN legacy_code IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN stored_id WHEN 'found' THEN found END AS location_id_r12,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(' |', label, ' code ', legacy_code, ' is not set up')
       END AS error_text
FROM uses, LATERAL (
    SELECT count(*) AS n, max(master_id) AS found
    FROM new_masters
    WHERE kind = 'location' AND code = if(upper(legacy_code) = 'CORPORATE', '', '0') || legacy_code
      AND (end_date IS NULL OR end_date > run_time)
)

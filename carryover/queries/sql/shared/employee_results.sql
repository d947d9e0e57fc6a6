-- The employee lookup on every staged row.
-- uses: staged, new_masters
SELECT record_type, row_id, pending,
       CASE WHEN employee_number IS NULL OR employee_name IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN employee_id_r12 WHEN 'found' THEN found END AS id,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(
           ' |Employee with number ', employee_number, ' and name ', employee_name, ' is not converted to r12'
       ) END AS error_text
FROM staged, LATERAL (
    SELECT count(*) AS n, max(master_id) AS found
    FROM new_masters
    WHERE kind = 'person' AND upper(name) = upper(employee_name) AND person_type = 6
      AND run_time BETWEEN start_date AND end_date
)

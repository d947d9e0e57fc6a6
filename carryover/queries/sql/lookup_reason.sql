-- uses: staged, new_masters
SELECT row_id,
       CASE WHEN reason_name IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN reason_id_r12 WHEN 'found' THEN found END AS reason_id_r12,
       CASE WHEN outcome IN ('missing', 'ambiguous')
            THEN concat(' |reason with name ', reason_name, ' is not converted to r12')
       END AS error_text
FROM staged, LATERAL (
    SELECT count(*) AS n, max(master_id) AS found
    FROM new_masters
    WHERE kind = 'reason' AND upper(name) = upper(reason_name)
)
WHERE pending AND record_type = 'line'

-- uses: staged, new_masters
SELECT row_id,
       CASE WHEN uom IS NULL THEN 'skipped' WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END
           AS outcome,
       CASE outcome WHEN 'skipped' THEN uom_r12 WHEN 'found' THEN uom END AS uom_r12,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(' |UOM code', uom, ' is not converted to r12') END
           AS error_text
FROM staged, LATERAL (
    SELECT count(*) AS n
    FROM new_masters
    WHERE kind = 'uom' AND code = uom AND (end_date IS NULL OR end_date > run_time)
)
WHERE pending AND record_type = 'line'

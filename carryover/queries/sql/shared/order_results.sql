-- The purchase order lookup on every staged line.
-- uses: staged, run_context
SELECT record_type, row_id, pending,
       CASE WHEN po_number IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN po_header_id_r12 WHEN 'found' THEN found END AS id,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(' |po number ', po_number, ' is not converted to r12')
       END AS error_text
FROM staged, LATERAL (
    SELECT count(DISTINCT p.po_header_id) AS n, max(p.po_header_id) AS found
    FROM target_po_lines p SEMI JOIN run_context USING (org_id)
    WHERE p.po_number = staged.po_number AND authorization_status = 'APPROVED' AND enabled_flag = 'Y'
      AND coalesce(start_date_active <= TIMESTAMP '2024-06-28 12:00:00', true)
      AND coalesce(end_date_active >= TIMESTAMP '2024-06-28 12:00:00', true)
)
WHERE record_type = 'line'

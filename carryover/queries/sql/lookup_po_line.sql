-- uses: lookup_po_header, run_context
SELECT row_id,
       CASE WHEN o.po_header_id_r12 IS NULL OR po_line_num IS NULL OR shipment_num IS NULL
                 OR po_distribution_num IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN po_line_id_r12 WHEN 'found' THEN line_id END AS po_line_id_r12,
       CASE outcome WHEN 'skipped' THEN po_line_location_id_r12 WHEN 'found' THEN schedule_id END
           AS po_line_location_id_r12,
       CASE outcome WHEN 'skipped' THEN po_distribution_id_r12 WHEN 'found' THEN distribution_id END
           AS po_distribution_id_r12,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(
           ' |PO with line number ', po_line_num, ' shipment number', shipment_num,
           'distribution num ', po_distribution_num, ' and header id ', po_header_id, ' is not converted to r12'
       ) END AS error_text
FROM staged_lines s
JOIN (SELECT row_id, po_header_id_r12 FROM lookup_po_header) o USING (row_id), LATERAL (
    SELECT count(*) AS n, max(p.po_line_id) AS line_id, max(p.po_line_location_id) AS schedule_id,
           max(p.po_distribution_id) AS distribution_id
    FROM target_po_lines p SEMI JOIN run_context USING (org_id)
    WHERE p.po_header_id = o.po_header_id_r12 AND p.line_num = s.po_line_num AND p.shipment_num = s.shipment_num
      AND p.distribution_num = s.po_distribution_num AND p.distribution_org_id = p.org_id
)

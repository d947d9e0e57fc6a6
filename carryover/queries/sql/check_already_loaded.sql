-- uses: lookup_po_header, lookup_po_line
SELECT row_id, count(r.transaction_id) AS existing_rows, min(r.transaction_id) AS first_transaction_id,
       CASE WHEN existing_rows > 0 THEN ' |Receipt already created for this record' END AS error_text
FROM staged_lines s
JOIN lookup_po_header o USING (row_id)
JOIN lookup_po_line l USING (row_id)
LEFT JOIN target_receipts r
    ON r.po_header_id = o.po_header_id_r12 AND r.po_line_id = l.po_line_id_r12
    AND r.po_line_location_id = l.po_line_location_id_r12 AND r.po_distribution_id = l.po_distribution_id_r12
    AND r.interface_source_line_id = s.shipment_line_id
GROUP BY row_id

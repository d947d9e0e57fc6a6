SELECT row_id, po_line_location_id_r12, ordered AS ordered_quantity,
       (coalesce(received, 0) + sum(coalesce(receipt_quantity, 0)) OVER (
           PARTITION BY po_line_location_id_r12 ORDER BY row_id
       ))::DECIMAL(28, 4) AS total_after,
       CASE WHEN ordered IS NULL THEN 'unknown' WHEN total_after > ordered THEN 'over' ELSE 'fits' END AS verdict,
       if(verdict = 'over', total_after - ordered, NULL)::DECIMAL(28, 4) AS excess
FROM staged_lines
LEFT JOIN (
    SELECT po_line_location_id AS schedule, max(quantity) AS ordered, max(quantity_received) AS received
    FROM target_po_lines GROUP BY ALL
) ON schedule = po_line_location_id_r12
WHERE lower(process_status) = 'validated' AND po_line_location_id_r12 IS NOT NULL

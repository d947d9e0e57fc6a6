-- uses: po_lines, run_context
SELECT po_number, line_num, shipment_num, due_quantity, count(DISTINCT po_line_location_id) AS schedules,
       CASE WHEN schedules = 1 THEN max(coalesce(quantity_received, 0)) END AS target_quantity,
       CASE WHEN schedules = 0 THEN 'no_schedule' WHEN schedules > 1 THEN 'ambiguous'
            WHEN abs(target_quantity - due_quantity) < 0.05 THEN 'balanced'
            WHEN target_quantity = 0 THEN 'not_received'
            WHEN target_quantity < due_quantity THEN 'short' ELSE 'over' END AS verdict
FROM (
    SELECT po_number, line_num, shipment_num, max(receipt_quantity) AS due_quantity
    FROM po_lines
    WHERE eligible AND po_number IS NOT NULL AND line_num IS NOT NULL AND shipment_num IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (FROM target_po_lines SEMI JOIN run_context USING (org_id)) USING (po_number, line_num, shipment_num)
GROUP BY po_number, line_num, shipment_num, due_quantity

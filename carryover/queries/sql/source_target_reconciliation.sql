SELECT shipment_line_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.total, 0)::DECIMAL(28, 4) AS source_quantity, coalesce(t.total, 0)::DECIMAL(28, 4) AS target_quantity,
       CASE WHEN target_rows = 0 THEN 'missing'
            WHEN target_rows > 1 THEN 'loaded_twice'
            WHEN source_rows = 0 AND shipment_line_id IN (
                SELECT shipment_line_id FROM staged_lines WHERE lower(process_status) = 'interfaced'
            ) THEN 'in_flight'
            WHEN source_rows = 0 THEN 'unexpected'
            WHEN source_quantity <> target_quantity THEN 'quantity_differs'
            ELSE 'matched' END AS verdict
FROM (
    SELECT shipment_line_id, count(*) AS n, sum(receipt_quantity) AS total
    FROM staged_lines WHERE lower(process_status) = 'success' GROUP BY ALL
) s
FULL JOIN (
    SELECT interface_source_line_id AS shipment_line_id, count(*) AS n, sum(quantity) AS total
    FROM target_receipts WHERE transaction_type = 'RECEIVE' AND interface_source_line_id IS NOT NULL GROUP BY ALL
) t USING (shipment_line_id)

-- uses: receipts
WITH itemized AS (
    SELECT transaction_id, item_id, quantity
    FROM receipts JOIN legacy_shipment_lines USING (shipment_line_id)
    WHERE quantity > 0
)
SELECT *, CASE WHEN quantity >= 10 * median_quantity THEN 'high' WHEN 10 * quantity <= median_quantity THEN 'low' END
              AS direction
FROM itemized
JOIN (
    SELECT item_id, list(quantity ORDER BY quantity)[(count(*) + 1) // 2] AS median_quantity, count(*) AS item_receipts
    FROM itemized GROUP BY item_id
) USING (item_id)
WHERE item_receipts >= 5 AND direction IS NOT NULL

-- uses: po_lines, fresh_lines, receipts
SELECT po_header_id, po_line_id, po_line_location_id, po_line_rows, open_quantity,
       count(transaction_id) AS receipts, max(transaction_date) AS last_receipt_date
FROM (
    SELECT po_header_id, po_line_id, po_line_location_id, count(*) AS po_line_rows,
           max(open_quantity)::DECIMAL(28, 4) AS open_quantity
    FROM po_lines ANTI JOIN fresh_lines USING (po_header_id, po_line_id, po_line_location_id)
    WHERE eligible
    GROUP BY ALL
)
LEFT JOIN receipts USING (po_header_id, po_line_id, po_line_location_id)
GROUP BY ALL

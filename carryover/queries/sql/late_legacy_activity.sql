-- uses: movements
SELECT po_header_id, po_line_id, po_line_location_id, sent_transaction_id, count(*) AS later_transactions,
       sum(change)::DECIMAL(28, 4) AS net_change, max(creation_date) AS last_entered,
       count(*) FILTER (creation_date::DATE > transaction_date::DATE) AS backdated
FROM (
    SELECT po_header_id, po_line_id, po_line_location_id, max(transaction_id) AS sent_transaction_id
    FROM staged_lines WHERE lower(process_status) IN ('interfaced', 'success') GROUP BY ALL
)
JOIN movements USING (po_header_id, po_line_id, po_line_location_id)
WHERE transaction_id > sent_transaction_id
GROUP BY ALL

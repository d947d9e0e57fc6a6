-- The lines of a full extraction.
-- uses: line_candidates, extract_work_rows
SELECT *
FROM line_candidates
WHERE eligible AND transaction_id IN (
    SELECT max(transaction_id) FROM extract_work_rows GROUP BY po_header_id, po_line_id, po_line_location_id
)

-- uses: extract_receipt_lines
WITH sides AS (
    SELECT *, count(*) OVER line AS n, bool_or(lower(process_status) IN ('interfaced', 'success')) OVER line AS sent
    FROM (
        SELECT 'old' AS side, * FROM staged_lines
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM extract_receipt_lines
    )
    WINDOW line AS (PARTITION BY side, po_header_id, po_line_id, po_line_location_id)
    QUALIFY row_number() OVER (line ORDER BY transaction_id DESC, receipt_quantity DESC NULLS LAST) = 1
)
SELECT po_header_id, po_line_id, po_line_location_id,
       CASE WHEN o.n IS NULL THEN 'insert'
            WHEN o.sent THEN 'locked'
            WHEN f.n IS NULL THEN 'delete'
            WHEN o.transaction_id = f.transaction_id AND o.receipt_quantity IS NOT DISTINCT FROM f.receipt_quantity
                THEN 'keep'
            ELSE 'replace' END AS action,
       o.transaction_id AS old_transaction_id, f.transaction_id AS new_transaction_id,
       o.receipt_quantity AS old_quantity, f.receipt_quantity AS new_quantity,
       CASE WHEN action = 'delete' THEN 0 WHEN action IN ('locked', 'keep') THEN o.n ELSE f.n END AS rows_after
FROM (SELECT * FROM sides WHERE side = 'old') o
FULL JOIN (SELECT * FROM sides WHERE side = 'new') f USING (po_header_id, po_line_id, po_line_location_id)

-- uses: movements
SELECT po_header_id, po_line_id, po_line_location_id, coalesce(n, 0) AS transactions,
       coalesce(net, 0)::DECIMAL(28, 4) AS net_quantity, stated AS stated_quantity,
       (stated - net_quantity)::DECIMAL(28, 4) AS difference,
       CASE WHEN stated IS NULL THEN 'no_po_line' WHEN abs(difference) < 0.05 THEN 'agrees' ELSE 'differs' END
           AS verdict
FROM (
    SELECT po_header_id, po_line_id, po_line_location_id, max(coalesce(quantity_received, 0)) AS stated
    FROM converted_po_lines GROUP BY ALL
)
FULL JOIN (
    SELECT po_header_id, po_line_id, po_line_location_id, count(*) AS n, sum(change) AS net FROM movements GROUP BY ALL
) USING (po_header_id, po_line_id, po_line_location_id)
WHERE po_header_id IS NOT NULL AND po_line_id IS NOT NULL AND po_line_location_id IS NOT NULL

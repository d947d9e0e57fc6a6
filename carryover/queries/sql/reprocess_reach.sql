-- uses: order_links, marked
WITH RECURSIVE reached (shipment_header_id, hops, origin_shipment_id) USING KEY (shipment_header_id) AS (
    SELECT shipment_header_id, 0, shipment_header_id FROM marked
    UNION
    SELECT shipment_header_id, min(hops) + 1, min(origin)
    FROM (
        SELECT po_header_id, min(hops) AS hops, min(origin_shipment_id) AS origin
        FROM reached JOIN order_links USING (shipment_header_id)
        GROUP BY po_header_id
    )
    JOIN order_links USING (po_header_id)
    ANTI JOIN recurring.reached USING (shipment_header_id)
    GROUP BY shipment_header_id
)
SELECT *, shipment_header_id IN (
    SELECT shipment_header_id FROM staged_lines WHERE lower(process_status) IN ('interfaced', 'success')
) AS loaded
FROM reached

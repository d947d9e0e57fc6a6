-- uses: order_links, receipts
WITH RECURSIVE batches (po_header_id, batch_id) USING KEY (po_header_id) AS (
    SELECT DISTINCT po_header_id, po_header_id FROM order_links
    UNION
    SELECT po_header_id, min(offer)
    FROM (
        SELECT shipment_header_id, min(batch_id) AS offer
        FROM batches JOIN order_links USING (po_header_id)
        GROUP BY shipment_header_id
    )
    JOIN order_links USING (shipment_header_id)
    JOIN recurring.batches so_far USING (po_header_id)
    WHERE offer < so_far.batch_id
    GROUP BY po_header_id
)
SELECT *
FROM batches
JOIN (
    SELECT batch_id, count(DISTINCT po_header_id) AS batch_orders,
           count(DISTINCT shipment_header_id) AS batch_shipments, count(*) AS batch_receipts
    FROM batches JOIN receipts USING (po_header_id)
    GROUP BY batch_id
) USING (batch_id)

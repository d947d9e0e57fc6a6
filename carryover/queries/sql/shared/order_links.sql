-- Which orders were received in which shipments.
-- uses: receipts
SELECT DISTINCT po_header_id, shipment_header_id FROM receipts WHERE po_header_id IS NOT NULL

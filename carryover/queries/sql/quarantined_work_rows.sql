-- uses: gathered
SELECT conversion_id, transaction_id, shipment_header_id, po_header_id, po_line_id, po_line_location_id, po_number,
       len(po.distribution_nums)::INT AS distribution_count, receipt_quantity
FROM gathered
WHERE eligible AND quarantined

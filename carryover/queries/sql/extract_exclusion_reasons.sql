-- uses: receipts, po_lines, shipment_headers, old_masters, gathered, extract_work_rows, fresh_lines
WITH matched AS (
    SELECT transaction_id, shipment_header_id, shipment_line_id, process_status, cancel_flag, eligible, legacy_po_number
    FROM receipts JOIN po_lines USING (po_header_id, po_line_id, po_line_location_id)
), shipped AS (
    SELECT transaction_id, vendor_id, vendor_site_id, ship_to_location_id,
           legacy_po_number LIKE h.attribute9 || '%' AS number_fits
    FROM matched
    JOIN shipment_headers h USING (shipment_header_id)
    JOIN legacy_shipment_lines USING (shipment_header_id, shipment_line_id)
    WHERE eligible
), mastered AS (
    SELECT * FROM shipped
    WHERE vendor_id IN (SELECT master_id FROM old_masters WHERE kind = 'vendor')
      AND vendor_site_id IN (SELECT master_id FROM old_masters WHERE kind = 'vendor_site')
      AND ship_to_location_id IN (SELECT master_id FROM old_masters WHERE kind = 'location')
)
SELECT transaction_id, vendor_id, CASE
    WHEN transaction_id NOT IN (SELECT transaction_id FROM matched) THEN 'no_po_line'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM matched WHERE process_status = 'SUCCESS')
        THEN 'po_not_converted'
    WHEN transaction_id NOT IN (
        SELECT transaction_id FROM matched WHERE process_status = 'SUCCESS' AND cancel_flag = 'N'
    ) THEN 'cancelled'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM matched WHERE eligible) THEN 'nothing_open'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM shipped) THEN 'no_shipment'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM mastered) THEN 'no_master'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM mastered WHERE number_fits) THEN 'po_number_mismatch'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM gathered WHERE eligible) THEN 'former_header_employee'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM extract_work_rows) THEN 'several_distributions'
    WHEN transaction_id NOT IN (
        SELECT max(transaction_id) FROM extract_work_rows GROUP BY po_header_id, po_line_id, po_line_location_id
    ) THEN 'superseded'
    WHEN (vendor_id IN (SELECT master_id FROM old_masters WHERE kind = 'vendor')
          AND vendor_site_id IN (SELECT master_id FROM old_masters WHERE kind = 'vendor_site')) IS NOT TRUE
        THEN 'no_line_vendor'
    WHEN transaction_id NOT IN (SELECT transaction_id FROM fresh_lines) THEN 'former_line_employee'
    ELSE 'extracted' END AS reason
FROM receipts

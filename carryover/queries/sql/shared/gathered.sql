-- Every combination of an unsettled PO line, a receipt, its shipment and the shipment's masters.
-- uses: po_lines, transactions, shipment_headers, shipment_lines, old_masters
SELECT p AS po, t AS txn, h AS shipment, l AS shipment_line,
       p.eligible, coalesce(len(p.distribution_nums), 0) > 1 AS quarantined,
       p.conversion_id, t.transaction_id, t.shipment_header_id, t.shipment_line_id,
       p.po_header_id, p.po_line_id, p.po_line_location_id, p.po_number, p.receipt_quantity,
       p.distribution_nums[1] AS po_distribution_num,
       vendor.code AS vendor_num, vendor.name AS vendor_name,
       ship_to.code AS ship_to_location_code, ship_to.parent_id AS ship_to_organization_id,
       terms.name AS payment_terms, person.code AS employee_number, person.name AS employee_name
FROM po_lines p
JOIN transactions t
    ON t.po_header_id = p.po_header_id AND t.po_line_id = p.po_line_id
    AND t.po_line_location_id = p.po_line_location_id
JOIN shipment_headers h ON h.shipment_header_id = t.shipment_header_id
JOIN shipment_lines l ON l.shipment_header_id = t.shipment_header_id AND l.shipment_line_id = t.shipment_line_id
JOIN old_masters vendor ON vendor.kind = 'vendor' AND vendor.master_id = h.vendor_id
JOIN old_masters site ON site.kind = 'vendor_site' AND site.master_id = h.vendor_site_id
JOIN old_masters ship_to ON ship_to.kind = 'location' AND ship_to.master_id = l.ship_to_location_id
LEFT JOIN old_masters terms ON terms.kind = 'terms' AND terms.master_id = h.payment_terms_id
LEFT JOIN old_masters person ON person.kind = 'person' AND person.master_id = h.employee_id
WHERE p.unsettled AND t.transaction_type = 'RECEIVE'
  AND p.legacy_po_number LIKE h.attribute9 || '%'
  AND person.person_type IS DISTINCT FROM 9

-- The staged line that each usable work row would give if it were the latest of its PO line.
-- uses: gathered, old_masters
SELECT w.* EXCLUDE (vendor_num, vendor_name, employee_number, employee_name),
       vendor.code AS vendor_num, vendor.name AS vendor_name, w.po.vendor_site_code,
       person.code AS employee_number, person.name AS employee_name, category.code AS category,
       place.code AS location_code, destination.code AS deliverto, reason.name AS reason_name
FROM gathered w
JOIN old_masters vendor ON vendor.kind = 'vendor' AND vendor.master_id = w.txn.vendor_id
JOIN old_masters site ON site.kind = 'vendor_site' AND site.master_id = w.txn.vendor_site_id
LEFT JOIN old_masters person ON person.kind = 'person' AND person.master_id = w.txn.employee_id
LEFT JOIN old_masters place ON place.kind = 'location' AND place.master_id = w.txn.location_id
LEFT JOIN old_masters destination
    ON destination.kind = 'location' AND destination.master_id = w.txn.deliver_to_location_id
LEFT JOIN old_masters reason ON reason.kind = 'reason' AND reason.master_id = w.txn.reason_id
LEFT JOIN old_masters category ON category.kind = 'category' AND category.master_id = w.shipment_line.category_id
WHERE NOT w.quarantined AND person.person_type IS DISTINCT FROM 9

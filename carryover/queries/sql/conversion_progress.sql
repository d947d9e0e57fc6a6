-- uses: staged
SELECT grain, if(grain LIKE 'vendor%', coalesce(vendor_num, 'none'), 'all') AS vendor_num,
       if(grain LIKE '%status', coalesce(status, 'none'), 'all') AS status,
       count(*) AS line_count, count(DISTINCT shipment_header_id) AS shipments,
       count(DISTINCT po_header_id) AS po_count,
       count(*) FILTER (staged.status IN ('validation error', 'load_error', 'import error')) AS failed_lines,
       count(*) FILTER (staged.status = 'success') / count(*) AS success_share
FROM staged, unnest(['vendor_status', 'vendor', 'status', 'total']) grains(grain)
WHERE record_type = 'line'
GROUP BY 1, 2, 3

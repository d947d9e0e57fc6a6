-- uses: staged
SELECT shipment_header_id,
       count(*) FILTER (record_type = 'header' AND sent) AS loaded_headers,
       count(*) FILTER (record_type = 'header' AND NOT sent) AS other_headers,
       count(*) FILTER (record_type = 'line' AND sent) AS loaded_lines,
       count(*) FILTER (record_type = 'line' AND NOT sent) AS other_lines,
       coalesce(sum(receipt_quantity) FILTER (NOT sent), 0)::DECIMAL(28, 4) AS quantity_behind,
       count(*) FILTER (record_type = 'header' AND status = 'import error') AS refused_headers,
       count(*) FILTER (record_type = 'line' AND status = 'import error') AS refused_lines
FROM (SELECT *, coalesce(status IN ('interfaced', 'success', 'import error'), false) AS sent FROM staged)
GROUP BY shipment_header_id
HAVING count(DISTINCT sent) = 2

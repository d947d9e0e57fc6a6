-- uses: plan_id_ranges, extract_work_rows, line_candidates, header_candidates
WITH ranges AS (
    SELECT range_no, from_id, to_id FROM plan_id_ranges WHERE run_mode = 'EXTRACT'
), work AS (
    SELECT * FROM extract_work_rows JOIN ranges ON conversion_id BETWEEN from_id AND to_id
), latest AS (
    SELECT range_no, max(transaction_id) AS transaction_id
    FROM work
    GROUP BY range_no, po_header_id, po_line_id, po_line_location_id
), lines AS (
    SELECT range_no, shipment_header_id, vendor_site_code
    FROM line_candidates
    JOIN ranges ON conversion_id BETWEEN from_id AND to_id
    SEMI JOIN latest USING (range_no, transaction_id)
    WHERE eligible
    QUALIFY range_no = min(range_no) OVER (PARTITION BY transaction_id)
), first_sites AS (
    SELECT DISTINCT * FROM lines QUALIFY range_no = min(range_no) OVER (PARTITION BY shipment_header_id)
), headers AS (
    SELECT DISTINCT r.range_no, head, vendor_site_code
    FROM header_candidates
    JOIN ranges r ON head.conversion_id BETWEEN from_id AND to_id
    JOIN first_sites s ON s.range_no = r.range_no AND s.shipment_header_id = head.shipment_header_id
    WHERE eligible
)
SELECT *,
       (SELECT count(*) FROM work WHERE work.range_no = ranges.range_no) AS work_rows,
       (SELECT count(*) FROM lines WHERE lines.range_no = ranges.range_no) AS line_rows,
       (SELECT count(*) FROM headers WHERE headers.range_no = ranges.range_no) AS header_rows
FROM ranges

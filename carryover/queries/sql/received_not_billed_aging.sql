-- uses: po_lines, receipts
WITH unbilled AS (
    SELECT DISTINCT ON (po_header_id, po_line_id, po_line_location_id) *
    FROM po_lines
    WHERE process_status = 'SUCCESS' AND cancel_flag = 'N' AND open_quantity >= 0.05
      AND po_header_id IS NOT NULL AND po_line_id IS NOT NULL AND po_line_location_id IS NOT NULL
    ORDER BY open_quantity DESC, uom_code NULLS LAST
), latest AS (
    SELECT DISTINCT ON (po_header_id, po_line_id, po_line_location_id) *,
           DATE '2024-06-28' - transaction_date::DATE AS age
    FROM receipts
    ORDER BY transaction_id DESC
)
SELECT *, open_quantity::DOUBLE / (sum(open_quantity) OVER (PARTITION BY vendor_id, uom_code))::DOUBLE AS share
FROM (
    SELECT vendor_id, uom_code,
           CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
                WHEN age <= 365 THEN '181-365' WHEN age > 365 THEN 'over 365' ELSE 'no receipt' END AS age_band,
           count(*) AS po_lines, sum(open_quantity)::DECIMAL(28, 4) AS open_quantity
    FROM unbilled LEFT JOIN latest USING (po_header_id, po_line_id, po_line_location_id)
    GROUP BY ALL
)

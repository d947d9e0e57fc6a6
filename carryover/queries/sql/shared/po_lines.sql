-- Converted PO lines, with their open quantity and whether extraction takes them.
SELECT *,
       coalesce(quantity_received, 0) - coalesce(quantity_billed, 0) AS open_quantity,
       if(open_quantity > 0, open_quantity, quantity_received)::DECIMAL(18, 4) AS receipt_quantity,
       process_status = 'SUCCESS' AND cancel_flag = 'N' AND round(open_quantity, 1) <> 0 AS unsettled,
       unsettled AND quantity_received <> 0 AS eligible
FROM (SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS '\0' FROM converted_po_lines)

-- uses: receipts
SELECT transaction_id, vendor_id, po_line_location_id, quantity, previous_transaction_id,
       gap // 1000000 AS gap_seconds,
       last_value(if(gap <= 900000000, NULL, transaction_id) IGNORE NULLS) OVER (
           PARTITION BY vendor_id, po_line_location_id, quantity ORDER BY transaction_date, transaction_id
       ) AS first_transaction_id
FROM (
    SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id,
           epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER alike AS gap
    FROM receipts
    WHERE vendor_id IS NOT NULL AND po_line_location_id IS NOT NULL AND quantity IS NOT NULL
    WINDOW alike AS (PARTITION BY vendor_id, po_line_location_id, quantity ORDER BY transaction_date, transaction_id)
)
QUALIFY first_transaction_id <> transaction_id

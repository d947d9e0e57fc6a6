-- uses: receipts
SELECT transaction_date::DATE AS receipt_day, vendor_id, count(*) AS receipts,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS total_quantity,
       count(*) FILTER (creation_date > transaction_date + INTERVAL 24 HOURS) AS late_receipts,
       max(transaction_id) AS last_transaction_id
FROM receipts
GROUP BY ALL

-- uses: receipts, run_context
SELECT *,
       EXISTS (
           SELECT 1 FROM target_masters
           WHERE kind = 'ledger_period' AND code = 'PO' AND flag = 'O'
             AND parent_id = (SELECT books_id FROM run_context)
             AND start_date <= receipt_day AND receipt_day < end_date
       ) AS purchasing_open,
       EXISTS (
           SELECT 1 FROM target_masters
           WHERE kind = 'inventory_period' AND receipt_day BETWEEN start_date::DATE AND end_date::DATE
             AND parent_id IN (SELECT master_id FROM target_masters WHERE kind = 'organization' AND upper(code) = 'DMI')
       ) AS inventory_open
FROM (SELECT transaction_date::DATE AS receipt_day, count(*) AS receipts FROM receipts GROUP BY ALL)

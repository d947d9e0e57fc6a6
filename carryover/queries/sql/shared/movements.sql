-- Each receipt, correction and return once, with its signed quantity.
SELECT DISTINCT ON (transaction_id) *,
       coalesce(if(transaction_type = 'RETURN TO VENDOR', -quantity, quantity), 0) AS change
FROM legacy_transactions
WHERE transaction_type IN ('RECEIVE', 'CORRECT', 'RETURN TO VENDOR')

-- Each legacy receipt once.
SELECT DISTINCT ON (transaction_id) * FROM legacy_transactions WHERE transaction_type = 'RECEIVE'

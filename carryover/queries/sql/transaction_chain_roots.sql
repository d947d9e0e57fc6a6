WITH RECURSIVE nodes AS (
    SELECT DISTINCT transaction_id, parent_transaction_id, transaction_type FROM legacy_transactions
), traced (transaction_id, ending, root_transaction_id, root_type, depth) AS (
    (
        SELECT transaction_id, 'rooted', transaction_id, transaction_type, 0
        FROM nodes WHERE parent_transaction_id IS NULL
        UNION ALL
        SELECT transaction_id, 'broken', NULL, NULL, NULL
        FROM nodes WHERE parent_transaction_id NOT IN (SELECT transaction_id FROM nodes)
    )
    UNION ALL
    SELECT child.transaction_id, ending, root_transaction_id, root_type, depth + 1
    FROM nodes child JOIN traced ON traced.transaction_id = child.parent_transaction_id
)
SELECT transaction_id, coalesce(ending, 'cycle') AS outcome, root_transaction_id, root_type, depth
FROM nodes LEFT JOIN traced USING (transaction_id)

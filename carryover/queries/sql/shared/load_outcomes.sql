-- Every staged row with what a load does with it.
-- uses: staged
SELECT s.*,
       CASE WHEN status IS DISTINCT FROM 'validated' THEN 'untouched'
            WHEN i.interface_id IS NOT NULL THEN 'present'
            WHEN own_id IS NULL OR s.header_interface_id IS NULL OR widest > 150
                 OR (s.record_type = 'line' AND receipt_quantity IS NULL)
                 OR row_id > min(row_id) OVER (PARTITION BY s.record_type, status, own_id) THEN 'rejected'
            ELSE 'written' END AS outcome
FROM (
    SELECT *, if(record_type = 'header', header_interface_id, interface_transaction_id) AS own_id,
           list_max(list_transform([*COLUMNS('attribute.*_r12')], lambda text: strlen(text))) AS widest
    FROM staged
) s
LEFT JOIN interface_rows i ON i.record_type = s.record_type AND i.interface_id = own_id

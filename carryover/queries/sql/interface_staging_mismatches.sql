-- uses: staged
WITH s AS (
    SELECT record_type, if(record_type = 'header', header_interface_id, interface_transaction_id) AS interface_id,
           status, receipt_quantity
    FROM staged
    WHERE interface_id IS NOT NULL
), paired AS (
    SELECT * FROM s JOIN interface_rows USING (record_type, interface_id)
), problems AS (
    SELECT record_type, interface_id, 'not_in_interface' AS problem
    FROM s ANTI JOIN interface_rows USING (record_type, interface_id) WHERE status = 'interfaced'
    UNION
    SELECT record_type, interface_id, 'not_staged' FROM interface_rows ANTI JOIN s USING (record_type, interface_id)
    UNION
    SELECT record_type, interface_id, 'status_behind' FROM paired WHERE status = 'validated'
    UNION
    SELECT record_type, interface_id, 'false_success'
    FROM paired WHERE status = 'success' AND upper(processing_status_code) = 'ERROR'
    UNION
    SELECT record_type, interface_id, 'quantity_differs'
    FROM paired WHERE record_type = 'line' AND receipt_quantity IS DISTINCT FROM quantity
    UNION
    SELECT record_type, interface_id, 'no_header'
    FROM interface_rows l
    WHERE record_type = 'line' AND NOT EXISTS (
        SELECT 1 FROM interface_rows h WHERE h.record_type = 'header' AND h.interface_id = l.header_interface_id
    )
)
SELECT *, (
    SELECT count(*) FROM s WHERE s.record_type = p.record_type AND s.interface_id = p.interface_id
) AS staged_rows
FROM problems p

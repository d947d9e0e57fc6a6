-- uses: staged
WITH members AS (
    SELECT i.record_type, i.interface_id, i.header_interface_id,
           coalesce(upper(i.processing_status_code) = 'PENDING', false) AS waiting,
           count(s.row_id) AS staged_rows,
           count(*) FILTER (s.status = 'success') AS succeeded,
           count(*) FILTER (s.status = 'interfaced') AS interfaced
    FROM interface_rows i
    LEFT JOIN staged s ON s.record_type = i.record_type
        AND i.interface_id = if(s.record_type = 'header', s.header_interface_id, s.interface_transaction_id)
    GROUP BY ALL
)
SELECT record_type, interface_id, header_interface_id,
       CASE WHEN sum(staged_rows) OVER whole = 0 THEN 'foreign'
            WHEN bool_or(NOT waiting OR succeeded > 0) OVER whole THEN 'started'
            ELSE 'withdrawn' END AS action,
       if(action = 'withdrawn', interfaced, 0) AS reopened_rows
FROM members
WINDOW whole AS (PARTITION BY coalesce(header_interface_id::VARCHAR, record_type || interface_id))
QUALIFY waiting

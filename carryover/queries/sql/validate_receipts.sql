-- uses: staged, validate_headers, validate_lines
WITH judged AS (
    SELECT record_type, row_id, shipment_header_id, process_status, process_stage, error_message,
           process_status = 'validated' AND bool_or(record_type = 'line' AND process_status = 'validation error')
               OVER (PARTITION BY shipment_header_id) AS dragged
    FROM (
        SELECT * FROM staged WHERE NOT pending
        UNION ALL BY NAME
        SELECT 'header' AS record_type, * FROM validate_headers
        UNION ALL BY NAME
        SELECT 'line' AS record_type, * FROM validate_lines
    )
)
SELECT record_type, row_id, shipment_header_id, if(dragged, 'validation error', process_status) AS process_status,
       process_stage,
       CASE WHEN dragged THEN left(concat(error_message, CASE record_type
           WHEN 'header' THEN ' |Corresponding line(s) failed validation'
           ELSE ' |One or More line(s) failed validation for this Header' END), 1000)
       ELSE error_message END AS error_message
FROM judged

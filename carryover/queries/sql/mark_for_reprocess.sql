SELECT record_type, row_id, shipment_header_id,
       if(bool_or(lower(stored) IN ('interfaced', 'success')) OVER shipment, 'held', 'marked') AS action,
       stored AS old_status,
       if(action = 'held', stored, 'RE-PROCESS') AS process_status
FROM (
    SELECT 'header' AS record_type, row_id, shipment_header_id, process_status AS stored FROM staged_headers
    UNION ALL
    SELECT 'line', row_id, shipment_header_id, process_status FROM staged_lines
)
WINDOW shipment AS (PARTITION BY shipment_header_id)
QUALIFY bool_or(lower(stored) = 'load_error') OVER shipment

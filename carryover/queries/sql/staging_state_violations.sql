-- uses: staged
WITH judged AS (
    SELECT record_type, row_id, shipment_header_id, status IN ('validated', 'interfaced', 'success') AS passed, [
        if(coalesce(status, '') NOT IN (
            'new', 'validated', 'validation error', 'interfaced', 'load_error', 'success', 'import error', 're-process'
        ), 'unknown_status', NULL),
        if(coalesce(process_stage, '') <> CASE
            WHEN status = 'new' THEN 'Extract'
            WHEN status IN ('validated', 'validation error') THEN 'Validation'
            WHEN status IN ('interfaced', 'load_error', 'success', 'import error') THEN 'Interfaced'
        END, 'wrong_stage', NULL),
        if(status IN ('validation error', 'load_error') AND error_message IS NULL, 'no_message', NULL),
        if(passed AND error_message IS NOT NULL, 'stray_message', NULL),
        if(passed AND (header_interface_id IS NULL OR record_type = 'line' AND interface_transaction_id IS NULL),
           'no_interface_id', NULL),
        if(count(DISTINCT record_type) OVER shipment = 1, 'alone', NULL),
        if(passed AND record_type = 'line'
           AND bool_or(record_type = 'header' AND status IN ('new', 'validation error')) OVER shipment,
           'ahead_of_header', NULL),
        if(record_type = 'line' AND row_id > min(row_id) OVER (PARTITION BY transaction_id), 'repeated', NULL)
    ] AS violations
    FROM staged
    WINDOW shipment AS (PARTITION BY shipment_header_id)
)
SELECT *
FROM (SELECT record_type, row_id, unnest(violations) AS violation, shipment_header_id FROM judged)
WHERE violation IS NOT NULL

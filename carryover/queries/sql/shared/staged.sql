-- Staged headers and lines in one table, with null for every empty string.
SELECT *,
       lower(process_status) AS status,
       coalesce(lower(process_status) IN ('new', 'validation error', 'import error'), false) AS pending
FROM (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS '\0'
    FROM (
        SELECT 'header' AS record_type, * FROM staged_headers
        UNION ALL BY NAME
        SELECT 'line' AS record_type, * FROM staged_lines
    )
)

-- Distinct import errors of the receiving feed, with the interface row that they name.
SELECT DISTINCT *,
       CASE table_name WHEN 'RCV_HEADERS_INTERFACE' THEN 'header' WHEN 'RCV_TRANSACTIONS_INTERFACE' THEN 'line' END
           AS record_type,
       if(table_name = 'RCV_HEADERS_INTERFACE', interface_header_id, interface_line_id) AS interface_id
FROM (SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS '\0' FROM import_errors)
WHERE interface_type = 'RCV-856'

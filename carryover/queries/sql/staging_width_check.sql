-- uses: staged
SELECT record_type, row_id::BIGINT AS row_id, column_name,
       CASE WHEN column_name IN ('uom', 'uom_r12') THEN 3
            WHEN column_name = 'vendor_site_code' THEN 15
            WHEN column_name = 'po_number' THEN 20
            WHEN column_name IN ('vendor_num', 'employee_number', 'reason_name') THEN 30
            WHEN column_name = 'category' THEN 40
            WHEN column_name = 'payment_terms' THEN 50
            WHEN column_name IN ('ship_to_location_code', 'location_code', 'deliverto') THEN 60
            WHEN column_name IN ('vendor_name', 'employee_name') THEN 240
            WHEN column_name = 'error_message' THEN 1000
            WHEN column_name LIKE 'attribute%' THEN 150 END AS max_width,
       if(column_name LIKE 'attribute%', strlen(text), length(text))::INT AS actual_width
FROM (SELECT COLUMNS(*)::VARCHAR FROM staged) UNPIVOT (text FOR column_name IN (* EXCLUDE (record_type, row_id)))
WHERE actual_width > max_width

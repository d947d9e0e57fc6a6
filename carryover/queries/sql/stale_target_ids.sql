-- uses: staged, vendor_results, site_results, employee_results, category_results, order_results
SELECT record_type, row_id, column_name,
       CASE column_name WHEN 'vendor_id_r12' THEN vendor_id_r12 WHEN 'vendor_site_id_r12' THEN vendor_site_id_r12
            WHEN 'employee_id_r12' THEN employee_id_r12 WHEN 'category_id_r12' THEN category_id_r12
            ELSE po_header_id_r12 END AS stored_id,
       id AS fresh_id, outcome
FROM (
    SELECT 'vendor_id_r12' AS column_name, * FROM vendor_results
    UNION ALL SELECT 'vendor_site_id_r12', * FROM site_results
    UNION ALL SELECT 'employee_id_r12', * FROM employee_results
    UNION ALL SELECT 'category_id_r12', * FROM category_results
    UNION ALL SELECT 'po_header_id_r12', * FROM order_results
)
JOIN staged USING (record_type, row_id)
WHERE status = 'validated' AND stored_id IS DISTINCT FROM fresh_id

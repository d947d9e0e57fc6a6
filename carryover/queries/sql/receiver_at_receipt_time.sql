-- uses: receipts, old_masters
SELECT transaction_id, employee_id,
       CASE WHEN employee_id NOT IN (SELECT master_id FROM old_masters WHERE kind = 'person') THEN 'unknown'
            WHEN count(master_id) OVER receipt = 0 THEN 'gap'
            WHEN count(master_id) OVER receipt = 1 THEN 'found'
            ELSE 'overlap' END AS outcome,
       count(master_id) OVER receipt AS covering_versions, name AS employee_name, person_type,
       start_date AS version_start
FROM receipts
LEFT JOIN (FROM old_masters WHERE kind = 'person')
    ON master_id = employee_id
    AND transaction_date::DATE BETWEEN coalesce(start_date, '-infinity')::DATE AND coalesce(end_date, 'infinity')::DATE
WHERE employee_id IS NOT NULL
WINDOW receipt AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (receipt ORDER BY start_date DESC NULLS LAST) = 1

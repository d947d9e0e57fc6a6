-- uses: new_masters
WITH current_masters AS (
    SELECT * FROM new_masters WHERE run_time BETWEEN coalesce(start_date, run_time) AND coalesce(end_date, run_time)
), units AS (
    SELECT * FROM current_masters WHERE kind = 'operating_unit' AND name = 'Domestic Goods'
), organizations AS (
    SELECT * FROM new_masters WHERE kind = 'organization' AND upper(code) = 'DMI'
)
SELECT (SELECT max(master_id) FROM current_masters WHERE kind = 'user' AND name = 'CONVERSION' HAVING count(*) = 1)
           AS user_id,
       (SELECT max(master_id) FROM units HAVING count(*) = 1) AS org_id,
       (SELECT max(parent_id) FROM units HAVING count(*) = 1) AS books_id,
       (SELECT max(master_id) FROM organizations HAVING count(*) = 1) AS organization_id,
       (SELECT max(parent_id) FROM new_masters WHERE kind = 'category_set' AND name = 'Inventory' HAVING count(*) = 1)
           AS default_category_id,
       EXISTS (
           SELECT 1 FROM new_masters
           WHERE kind = 'ledger_period' AND code = 'PO' AND flag = 'O'
             AND parent_id = (SELECT max(parent_id) FROM units HAVING count(*) = 1)
             AND start_date <= run_time::DATE AND run_time::DATE < end_date
       ) AS purchasing_open,
       EXISTS (
           SELECT 1 FROM new_masters
           WHERE kind = 'inventory_period' AND parent_id IN (SELECT master_id FROM organizations)
             AND run_time::DATE BETWEEN start_date::DATE AND end_date::DATE
       ) AS inventory_open

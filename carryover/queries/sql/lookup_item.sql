-- uses: old_masters, new_masters
WITH items AS (
    SELECT * FROM old_masters WHERE kind = 'item' QUALIFY count(*) OVER (PARTITION BY master_id) = 1
)
SELECT shipment_line_id, item_id,
       CASE WHEN item_id IS NULL THEN 'skipped' WHEN count(i.master_id) = 0 THEN 'unknown'
            WHEN count(t.master_id) = 1 THEN 'found' WHEN count(t.master_id) = 0 THEN 'missing'
            ELSE 'ambiguous' END AS outcome,
       CASE WHEN outcome = 'found' THEN max(t.master_id) END AS item_id_r12
FROM legacy_shipment_lines
LEFT JOIN items i ON i.master_id = item_id
LEFT JOIN new_masters t ON t.kind = 'item' AND t.code = i.code AND t.code2 = i.code2
GROUP BY shipment_line_id, item_id

-- The category lookup on every staged line.
-- uses: staged, new_masters
SELECT record_type, row_id, pending,
       CASE WHEN category IS NULL THEN 'skipped'
            WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE outcome WHEN 'skipped' THEN category_id_r12 WHEN 'found' THEN found END AS id,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(' |Category ', category, ' is not set up') END
           AS error_text
FROM staged, LATERAL (
    SELECT count(*) AS n, max(c.master_id) AS found
    FROM new_masters c
    JOIN new_masters link ON link.kind = 'category_link' AND link.master_id = c.master_id
    JOIN new_masters s ON s.kind = 'category_set' AND s.master_id = link.parent_id AND s.name = 'Inventory'
    WHERE c.kind = 'category' AND c.flag = 'Y' AND upper(c.code) = upper(category)
)
WHERE record_type = 'line'

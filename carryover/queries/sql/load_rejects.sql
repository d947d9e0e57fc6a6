-- uses: load_outcomes
WITH too_wide AS (
    SELECT record_type, row_id,
           string_agg(name || ' is longer than 150 bytes', '; ' ORDER BY regexp_extract(name, '\d+')::INT) AS widths
    FROM (SELECT record_type, row_id, COLUMNS('attribute.*_r12') FROM load_outcomes)
    UNPIVOT (text FOR name IN (COLUMNS('attribute')))
    WHERE strlen(text) > 150
    GROUP BY ALL
)
SELECT record_type, row_id, concat_ws('; ',
    if(record_type = 'line' AND own_id IS NULL, 'interface_transaction_id is missing', NULL),
    if(header_interface_id IS NULL, 'header_interface_id is missing', NULL),
    if(record_type = 'line' AND receipt_quantity IS NULL, 'receipt_quantity is missing', NULL),
    widths,
    CASE WHEN own_id IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY record_type, status, own_id)
         THEN if(record_type = 'line', 'interface_transaction_id', 'header_interface_id')
              || ' is already used by an earlier row' END
) AS reason
FROM load_outcomes LEFT JOIN too_wide USING (record_type, row_id)
QUALIFY outcome = 'rejected'

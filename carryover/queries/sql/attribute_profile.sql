-- uses: transactions, shipment_headers, shipment_lines
WITH cells AS (
    SELECT 'legacy_transactions' AS table_name, column_name, text
    FROM (SELECT DISTINCT * FROM transactions) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('attribute')))
    UNION ALL
    SELECT 'legacy_shipment_headers', column_name, text
    FROM shipment_headers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('attribute')))
    UNION ALL
    SELECT 'legacy_shipment_lines', column_name, text
    FROM shipment_lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('attribute')))
), tops AS (
    SELECT DISTINCT ON (table_name, column_name) table_name, column_name, text AS top_value, count(text) AS top_count
    FROM cells
    GROUP BY ALL
    ORDER BY top_count DESC, top_value
), profiled AS (
    SELECT table_name, 'attribute' || unnest(generate_series(1, slots)) AS column_name
    FROM (VALUES ('legacy_transactions', 14), ('legacy_shipment_headers', 11), ('legacy_shipment_lines', 11))
        AS widths (table_name, slots)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, count(text) AS filled_count,
       count(DISTINCT text) AS distinct_count, count(*) FILTER (regexp_full_match(text, '[0-9]+')) AS digit_count,
       count(*) FILTER (strlen(text) > 150) AS too_wide_count, max(strlen(text))::INT AS max_bytes,
       top_value, coalesce(top_count, 0) AS top_count
FROM profiled
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN tops USING (table_name, column_name)
GROUP BY ALL

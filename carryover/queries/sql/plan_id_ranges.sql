WITH setting AS (
    SELECT try_cast(any_value(code2) AS INT) AS n
    FROM target_masters
    WHERE kind = 'value_map' AND name = 'THREADS' AND code = 'RECEIPTS'
    HAVING count(*) = 1 AND regexp_full_match(any_value(code2), '0*[1-9][0-9]*')
), ids AS (
    SELECT 'EXTRACT' AS run_mode, conversion_id FROM converted_po_lines
    UNION ALL
    SELECT unnest(['VALIDATE', 'PROCESS']), conversion_id FROM staged_headers
), spans AS (
    SELECT run_mode, n, min(conversion_id) AS low, (2 * (max(conversion_id) - low) + n) // (2 * n) AS size
    FROM ids, setting
    GROUP BY run_mode, n
), ranges AS (
    SELECT run_mode, range_no::INT AS range_no, low + (range_no - 1) * (size + 1) AS from_id, from_id + size AS to_id
    FROM spans, generate_series(1, n) numbers(range_no)
)
SELECT *, (
    SELECT count(*) FROM ids WHERE ids.run_mode = ranges.run_mode AND conversion_id BETWEEN from_id AND to_id
) AS row_count
FROM ranges

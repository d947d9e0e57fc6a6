-- uses: counting_errors
SELECT group_id, count(*) FILTER (record_type = 'header') AS header_count,
       count(*) FILTER (record_type = 'line') AS line_count,
       count(*) FILTER (record_type = 'header' AND state = 'ERROR') AS failed_headers,
       count(*) FILTER (record_type = 'line' AND state = 'ERROR') AS failed_lines,
       count(*) FILTER (state NOT IN ('ERROR', 'SUCCESS')) AS unfinished_rows,
       coalesce(sum(n), 0)::BIGINT AS error_count, count(*) FILTER (state = 'ERROR' AND n IS NULL) AS unexplained_rows,
       (SELECT column_name FROM counting_errors e WHERE e.group_id = i.group_id AND column_name IS NOT NULL
        GROUP BY column_name ORDER BY count(*) DESC, column_name LIMIT 1) AS top_column,
       count(*) FILTER (state = 'ERROR') / count(*) AS failure_share
FROM (SELECT *, coalesce(upper(processing_status_code), '') AS state FROM interface_rows) i
LEFT JOIN (SELECT record_type, interface_id, count(*) AS n FROM counting_errors GROUP BY ALL)
    USING (record_type, interface_id)
WHERE group_id IS NOT NULL
GROUP BY group_id

-- uses: errors
SELECT time_bucket(INTERVAL 15 MINUTES, creation_date) - to_minutes(back) AS period_start,
       coalesce(column_name, 'none') AS blamed_column, count(*) AS error_count,
       count(*) FILTER (record_type = 'header') AS header_errors, count(*) FILTER (record_type = 'line') AS line_errors
FROM errors, unnest([0, 15, 30, 45]) quarters(back)
WHERE creation_date IS NOT NULL
GROUP BY ALL

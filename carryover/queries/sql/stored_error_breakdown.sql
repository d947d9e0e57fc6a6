-- uses: staged
SELECT record_type, coalesce(status, 'none') AS status, regexp_replace(piece, '[0-9]+', '#', 'g') AS pattern,
       count(*) AS pieces, count(DISTINCT row_id) AS staged_rows, count(DISTINCT shipment_header_id) AS shipments,
       min(row_id) AS first_row_id
FROM (SELECT *, trim(unnest(string_split(error_message, '|')), ' ') AS piece FROM staged)
WHERE piece <> ''
GROUP BY ALL

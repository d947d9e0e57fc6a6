WITH spans AS (
    SELECT size, min(header_interface_id) AS low,
           if(count(*) > size, (2 * count(*) + size) // (2 * size), 1) AS n,
           (2 * (max(header_interface_id) - low) + n) // (2 * n) + 1 AS width
    FROM staged_headers, unnest([10000, 100]) sizes(size)
    WHERE process_status = 'interfaced'
    GROUP BY size
), parts AS (
    SELECT size, k, low + (k - 1) * width AS first_id, low + k * width - 1 AS last_id
    FROM spans, generate_series(1, n) numbers(k)
)
SELECT record_type, interface_id, header_interface_id, g.k AS group_no, t.k AS trial_group_no,
       coalesce(g.k + (SELECT coalesce(max(group_id), 0) FROM interface_rows), group_id) AS group_id
FROM interface_rows
LEFT JOIN (FROM parts WHERE size = 10000) g ON header_interface_id BETWEEN g.first_id AND g.last_id
LEFT JOIN (FROM parts WHERE size = 100) t ON header_interface_id BETWEEN t.first_id AND t.last_id
WHERE upper(processing_status_code) = 'PENDING'

-- uses: old_masters, new_masters
WITH users AS (
    SELECT * FROM new_masters
    WHERE kind = 'user' AND run_time BETWEEN coalesce(start_date, run_time) AND coalesce(end_date, run_time)
), old_users AS (
    SELECT master_id, name AS user_name,
           (SELECT list(u.master_id) FROM users u WHERE u.name = o.name) AS same,
           (SELECT list(u.master_id) FROM users u WHERE upper(u.name) = upper(o.name)) AS alike
    FROM old_masters o
    WHERE kind = 'user'
    QUALIFY count(*) OVER (PARTITION BY master_id) = 1
)
SELECT shipment_header_id, user_name,
       CASE WHEN user_name IS NULL THEN 'unknown' WHEN len(same) = 1 THEN 'found'
            WHEN len(same) > 1 THEN 'ambiguous' ELSE 'missing' END AS exact_outcome,
       CASE WHEN len(same) = 1 THEN same[1] END AS exact_user_id,
       CASE WHEN user_name IS NULL THEN 'unknown' WHEN len(alike) = 1 THEN 'found'
            WHEN len(alike) > 1 THEN 'ambiguous' ELSE 'missing' END AS caseless_outcome,
       CASE WHEN len(alike) = 1 THEN alike[1] END AS caseless_user_id
FROM legacy_shipment_headers
LEFT JOIN old_users ON master_id = last_updated_by

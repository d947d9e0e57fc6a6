-- uses: old_masters, new_masters
WITH latest AS (
    SELECT DISTINCT ON (kind, master_id) kind, master_id AS legacy_id, CASE
        WHEN kind = 'vendor' AND name IS NOT NULL THEN code
        WHEN kind = 'location' THEN if(upper(code) = 'CORPORATE', '', '0') || code
        WHEN kind = 'reason' OR kind = 'person' AND code IS NOT NULL THEN upper(name) END AS sought
    FROM old_masters
    WHERE kind IN ('vendor', 'location', 'person', 'reason')
    ORDER BY start_date DESC NULLS LAST
), usable AS (
    SELECT kind, master_id, if(kind IN ('vendor', 'location'), code, upper(name)) AS sought
    FROM new_masters
    WHERE kind = 'reason'
       OR kind = 'vendor' AND flag = 'Y'
          AND run_time BETWEEN coalesce(start_date, run_time) AND coalesce(end_date, run_time)
       OR kind = 'location' AND coalesce(end_date > run_time, true)
       OR kind = 'person' AND person_type = 6 AND run_time BETWEEN start_date AND end_date
), uses AS (
    SELECT kind, legacy_id, count(DISTINCT transaction_id) AS n
    FROM legacy_transactions UNPIVOT (legacy_id FOR kind IN (
        vendor_id AS vendor, location_id AS location, employee_id AS person, reason_id AS reason
    ))
    GROUP BY ALL
)
SELECT kind, legacy_id,
       CASE WHEN sought IS NULL THEN 'skipped' WHEN count(master_id) = 1 THEN 'found'
            WHEN count(master_id) = 0 THEN 'missing' ELSE 'ambiguous' END AS outcome,
       CASE WHEN outcome = 'found' THEN max(master_id) END AS target_id, coalesce(n, 0) AS transactions
FROM latest LEFT JOIN usable USING (kind, sought) LEFT JOIN uses USING (kind, legacy_id)
GROUP BY kind, legacy_id, sought, n

-- uses: old_masters, new_masters
WITH sole AS (
    SELECT * FROM old_masters QUALIFY count(*) OVER (PARTITION BY kind, master_id) = 1
), known AS (
    SELECT o.master_id, o.code, (
        SELECT list(t.master_id) FROM new_masters t
        WHERE t.kind = 'operating_unit' AND t.name = u.name
          AND run_time BETWEEN coalesce(t.start_date, run_time) AND coalesce(t.end_date, run_time)
    ) AS units
    FROM sole o
    JOIN sole u ON u.kind = 'operating_unit' AND u.master_id = o.parent_id
    WHERE o.kind = 'organization'
), resolved AS (
    SELECT *, (
        SELECT list(t.master_id) FROM new_masters t
        WHERE t.kind = 'organization' AND [t.org_id] = units AND t.code = known.code
          AND coalesce(t.end_date >= run_time, true)
    ) AS organizations
    FROM known
), uses AS (
    SELECT shipment_line_id, unnest(['from', 'to']) AS direction,
           unnest([from_organization_id, to_organization_id]) AS legacy_id
    FROM legacy_shipment_lines
)
SELECT shipment_line_id, direction,
       CASE WHEN master_id IS NULL THEN 'unknown' WHEN units IS NULL THEN 'unit_missing'
            WHEN len(units) > 1 THEN 'unit_ambiguous' WHEN organizations IS NULL THEN 'missing'
            WHEN len(organizations) > 1 THEN 'ambiguous' ELSE 'found' END AS outcome,
       CASE WHEN len(units) = 1 THEN units[1] END AS org_id_r12,
       CASE WHEN len(organizations) = 1 THEN organizations[1] END AS organization_id_r12
FROM uses
LEFT JOIN resolved ON master_id = legacy_id
WHERE legacy_id IS NOT NULL

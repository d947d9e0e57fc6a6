-- uses: gap_results
SELECT lookup, legacy_value, count(*) FILTER (outcome = 'missing') AS missing_count,
       count(*) FILTER (outcome = 'ambiguous') AS ambiguous_count, count(DISTINCT shipment_header_id) AS shipments,
       count(DISTINCT shipment_header_id) FILTER (gaps = 1) AS sole_cause_shipments,
       rank() OVER (ORDER BY shipments DESC) AS impact_rank
FROM (
    SELECT *, count(DISTINCT (lookup, legacy_value)) OVER (PARTITION BY shipment_header_id) AS gaps FROM gap_results
)
GROUP BY lookup, legacy_value

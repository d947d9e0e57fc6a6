-- uses: staged, new_masters
WITH terms AS (
    SELECT name, count(*) AS n, max(master_id) AS id
    FROM new_masters WHERE kind = 'terms' AND upper(flag) = 'Y' GROUP BY name
), entries AS (
    SELECT code, count(*) AS n, max(code2) AS new_name
    FROM new_masters
    WHERE kind = 'value_map' AND name = 'PAY_TERM' AND (end_date IS NULL OR end_date > run_time)
    GROUP BY code
)
SELECT row_id,
       CASE WHEN payment_terms IS NULL THEN 'skipped'
            WHEN direct.n = 1 THEN 'found'
            WHEN mapped.n = 1 THEN 'mapped'
            WHEN direct.n > 1 OR entries.n > 1 OR mapped.n > 1 THEN 'ambiguous'
            ELSE 'missing' END AS outcome,
       CASE outcome WHEN 'found' THEN direct.id WHEN 'mapped' THEN mapped.id END AS payment_terms_id_r12,
       CASE WHEN outcome IN ('missing', 'ambiguous') THEN concat(' |Payment terms', payment_terms, ' not valid ') END
           AS error_text
FROM staged
LEFT JOIN terms direct ON direct.name = trim(payment_terms, ' ')
LEFT JOIN entries ON entries.code = payment_terms
LEFT JOIN terms mapped ON mapped.name = if(entries.n = 1, entries.new_name, NULL)
WHERE pending AND record_type = 'header'

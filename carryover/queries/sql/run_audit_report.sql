-- uses: gathered, extract_receipt_headers, fresh_lines, validate_receipts, load_outcomes, reconciled
WITH counted (run_mode, record_type, outcome) AS (
    SELECT 'EXTRACT', 'work', if(quarantined, 'failed', 'ok') FROM gathered WHERE eligible
    UNION ALL SELECT 'EXTRACT', 'header', 'ok' FROM extract_receipt_headers
    UNION ALL SELECT 'EXTRACT', 'line', 'ok' FROM fresh_lines
    UNION ALL SELECT 'VALIDATE', record_type, 'ok' FROM validate_receipts WHERE process_status = 'validated'
    UNION ALL SELECT 'VALIDATE', record_type, 'failed' FROM validate_receipts WHERE process_status = 'validation error'
    UNION ALL SELECT 'PROCESS', record_type, 'ok' FROM load_outcomes WHERE outcome IN ('written', 'present')
    UNION ALL SELECT 'PROCESS', record_type, 'failed' FROM load_outcomes WHERE outcome = 'rejected'
    UNION ALL SELECT 'IMPORT', record_type, 'ok' FROM reconciled WHERE imported
    UNION ALL SELECT 'IMPORT', record_type, 'failed' FROM reconciled WHERE refused
), results (stage, run_mode, outcome, result) AS (
    VALUES (1, 'EXTRACT', 'ok', 'extracted'), (1, 'EXTRACT', 'failed', 'set aside at extraction'),
           (2, 'VALIDATE', 'ok', 'that passed validation'), (2, 'VALIDATE', 'failed', 'that failed validation'),
           (3, 'PROCESS', 'ok', 'loaded into the interface'), (3, 'PROCESS', 'failed', 'rejected by the interface'),
           (4, 'IMPORT', 'ok', 'taken by the import'), (4, 'IMPORT', 'failed', 'refused by the import')
), subjects (place, record_type, subject) AS (
    VALUES (1, 'work', 'Work rows'), (2, 'header', 'Receipt headers'), (3, 'line', 'Receipt lines')
)
SELECT row_number() OVER (ORDER BY stage, place, outcome DESC)::INT AS entry_no, run_mode, record_type, outcome,
       coalesce(n, 0) AS record_count, 'Trial: ' || subject || ' ' || result AS description,
       rpad(description, 50, ' ') || lpad(record_count::VARCHAR, 10, ' ') AS summary_line
FROM results
JOIN subjects ON record_type <> 'work' OR run_mode = 'EXTRACT'
LEFT JOIN (SELECT *, count(*) AS n FROM counted GROUP BY ALL) USING (run_mode, record_type, outcome)

-- uses: employee_results
SELECT record_type, row_id, outcome, id AS employee_id_r12, error_text FROM employee_results WHERE pending

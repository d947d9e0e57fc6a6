-- uses: category_results
SELECT row_id, outcome, id AS category_id_r12, error_text FROM category_results WHERE pending

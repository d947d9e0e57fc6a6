-- uses: order_results
SELECT row_id, outcome, id AS po_header_id_r12, error_text FROM order_results WHERE pending

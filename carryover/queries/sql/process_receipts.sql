-- uses: load_outcomes, load_rejects
SELECT record_type, row_id, shipment_header_id, outcome,
       CASE outcome WHEN 'untouched' THEN process_status WHEN 'rejected' THEN 'load_error' ELSE 'interfaced' END
           AS process_status,
       if(outcome = 'untouched', process_stage, 'Interfaced') AS process_stage,
       coalesce(reason, error_message) AS error_message
FROM load_outcomes LEFT JOIN load_rejects USING (record_type, row_id)

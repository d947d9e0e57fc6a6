-- uses: errors
SELECT DISTINCT record_type, interface_id, e.creation_date AS error_time, error_message, group_id,
       (epoch_us(e.creation_date) - epoch_us(i.creation_date)) // 1000000 AS delay_seconds
FROM errors e JOIN interface_rows i USING (record_type, interface_id)
WHERE batch_id = group_id AND e.creation_date BETWEEN i.creation_date AND i.creation_date + INTERVAL 24 HOURS

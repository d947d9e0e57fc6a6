-- Target masters, with null for every empty string, and with the run time.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS '\0', TIMESTAMP '2024-06-28 12:00:00' AS run_time
FROM target_masters

-- Legacy masters, with null for every empty string.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS '\0' FROM legacy_masters

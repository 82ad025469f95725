SELECT COUNT(*) AS num_records, CAST(LEAST(COUNT(*), 5) AS INTEGER) AS preview_rows FROM roster

-- The first run in a warehouse: every file is new, and every key is inserted.
SELECT table_name, 1 AS run_number, rows_before AS count_new_rows, rows_after AS count_inserted,
       0::BIGINT AS count_updated, 0::BIGINT AS count_refreshed, 0::BIGINT AS count_kept, rows_after
FROM log_sizes

SELECT * FROM log_sizes

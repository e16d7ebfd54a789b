"""Column expressions for parsing, formatting and statistics, shared by all jobs."""

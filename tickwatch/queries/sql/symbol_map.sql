SELECT DISTINCT id, name, symbol FROM raw_events

WITH $stored_ticks, $autocorrelations
SELECT id, ticks, any_value(acf) FILTER (lag = 1) AS next_tick_acf,
    min(lag) FILTER (acf <= band) - 1 AS memory_ticks
FROM autocorrelations GROUP BY id, ticks

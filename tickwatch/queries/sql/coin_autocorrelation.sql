WITH $stored_ticks, $autocorrelations
SELECT * FROM autocorrelations

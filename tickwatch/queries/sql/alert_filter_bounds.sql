SELECT min(event_dt) AS min_date, max(event_dt) AS max_date, 3.0::DOUBLE AS min_z,
    max(z_score) FILTER (isfinite(z_score)) AS max_z,
    (SELECT count(DISTINCT symbol) FROM raw_events) AS symbol_count,
    (SELECT if(bool_or(symbol = 'BTC'), 'BTC', min(symbol)) FROM raw_events) AS default_symbol
FROM raw_alerts

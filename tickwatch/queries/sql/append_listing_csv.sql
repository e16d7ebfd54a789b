WITH $listing_objects, $quotes
SELECT id, nullif(name, '') AS name, nullif(symbol, '') AS symbol, price, event_ts AS last_updated,
    volume_24h, volume_change_24h, percent_change_1h, percent_change_24h
FROM numbers

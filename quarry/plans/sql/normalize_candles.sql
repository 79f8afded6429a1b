-- Candles renamed to feature names, with the UTC instant of the whole epoch seconds.
SELECT exchange, timestamp AS unix_timestamp, open AS price_open, high AS price_high, low AS price_low,
       close AS price_close, volume AS volume_btc, volume_currency, weighted_price,
       make_timestamp(trunc(timestamp)::BIGINT * 1000000) AS timestamp_utc
FROM price_candles

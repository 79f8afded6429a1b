-- Normalized candles from 2016-10-30 01:00 to 02:00 UTC, both ends included.
SELECT * FROM (
  SELECT exchange, timestamp AS unix_timestamp, open AS price_open, high AS price_high, low AS price_low,
         close AS price_close, volume AS volume_btc, volume_currency, weighted_price,
         make_timestamp(trunc(timestamp)::BIGINT * 1000000) AS timestamp_utc
  FROM price_candles
)
WHERE timestamp_utc BETWEEN TIMESTAMP '2016-10-30 01:00:00' AND TIMESTAMP '2016-10-30 02:00:00'

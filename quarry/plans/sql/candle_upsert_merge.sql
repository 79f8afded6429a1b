-- One candle per exchange and minute; rows equal in that key are copies.
SELECT exchange, timestamp, open, high, low, close, volume, volume_currency, weighted_price
FROM price_candles
QUALIFY row_number() OVER (PARTITION BY exchange, timestamp) = 1

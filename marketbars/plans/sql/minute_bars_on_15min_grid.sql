-- Minute bars whose whole epoch seconds are a multiple of 900.
SELECT time, open, high, low, close, volume, currency_pair
FROM minute_bars
WHERE time IS NOT NULL AND floor(epoch_us(time) / 1000000)::BIGINT % 900 = 0

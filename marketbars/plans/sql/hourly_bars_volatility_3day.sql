-- 3-day volatility: stddev of close levels divided by their count.
SELECT time, open, high, low, close, volume, currency_pair,
       volatility_3_day
FROM (
  SELECT *,
         stddev_samp(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) / nullif(count(close) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW), 0) AS volatility_3_day
  FROM (SELECT *, epoch_us(time) AS t FROM hourly_bars)
)

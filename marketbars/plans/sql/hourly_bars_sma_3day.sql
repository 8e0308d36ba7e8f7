-- 3-day simple moving average of close on hourly bars.
SELECT time, open, high, low, close, volume, currency_pair,
       sma_3_day
FROM (
  SELECT *,
         avg(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) AS sma_3_day
  FROM (SELECT *, epoch_us(time) AS t FROM hourly_bars)
)

-- 3-day SMA on hourly bars resampled from minute bars.
WITH hourly_from_minutes AS (
WITH r AS (
  SELECT currency_pair, open, high, low, close, volume, epoch_us(time) AS t
  FROM minute_bars WHERE time IS NOT NULL
), e AS (
  SELECT *, t - (((t % 3600000000) + 3600000000) % 3600000000) + 3600000000 AS bar_end FROM r
  UNION ALL
  SELECT *, t AS bar_end FROM r WHERE ((t % 3600000000) + 3600000000) % 3600000000 = 0
)
SELECT to_timestamp(0) + to_microseconds(bar_end) AS time,
       first(open ORDER BY t, close NULLS FIRST, open NULLS FIRST) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY t, close NULLS FIRST, open NULLS FIRST) AS close,
       sum(volume)::DOUBLE AS volume,
       currency_pair
FROM e
GROUP BY currency_pair, bar_end
HAVING max(t) = bar_end
)
SELECT time, open, high, low, close, volume, currency_pair,
       sma_3_day
FROM (
  SELECT *,
         avg(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) AS sma_3_day
  FROM (SELECT *, epoch_us(time) AS t FROM hourly_from_minutes)
)

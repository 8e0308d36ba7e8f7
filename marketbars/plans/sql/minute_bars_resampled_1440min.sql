-- 1440-minute bars from minute bars: the bar ending at T covers [T - 1440 min, T],
-- T on the epoch grid, and exists only where a row sits exactly on T.
WITH r AS (
  SELECT currency_pair, open, high, low, close, volume, epoch_us(time) AS t
  FROM {minutes} m WHERE time IS NOT NULL
), e AS (
  SELECT *, t - (((t % 86400000000) + 86400000000) % 86400000000) + 86400000000 AS bar_end FROM r
  UNION ALL
  SELECT *, t AS bar_end FROM r WHERE ((t % 86400000000) + 86400000000) % 86400000000 = 0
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

-- 3-day EMA of close whose decay alpha = 2 / (n + 1) depends on the frame's row count.
SELECT time, open, high, low, close, volume, currency_pair,
       CASE WHEN len(x3) > 0 AND pow((2.0 / (len(x3) + 1)), len(x3)) <> 1 THEN (1 - (2.0 / (len(x3) + 1))) / (1 - pow((2.0 / (len(x3) + 1)), len(x3))) * list_sum(list_transform(x3, lambda x, i: x * pow((2.0 / (len(x3) + 1)), len(x3) - i))) END AS ema_3_day
FROM (
  SELECT *,
         list(close::DOUBLE ORDER BY t, close) FILTER (WHERE close IS NOT NULL) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) AS x3
  FROM (SELECT *, epoch_us(time) AS t FROM hourly_bars)
)

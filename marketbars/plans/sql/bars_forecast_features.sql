-- SMA, EMA and volatility at 1 and 3 days over any bar relation.
SELECT time, open, high, low, close, volume, currency_pair,
       sma_1_day,
       CASE WHEN len(x1) > 0 AND pow((2.0 / (len(x1) + 1)), len(x1)) <> 1 THEN (1 - (2.0 / (len(x1) + 1))) / (1 - pow((2.0 / (len(x1) + 1)), len(x1))) * list_sum(list_transform(x1, lambda x, i: x * pow((2.0 / (len(x1) + 1)), len(x1) - i))) END AS ema_1_day,
       volatility_1_day,
       sma_3_day,
       CASE WHEN len(x3) > 0 AND pow((2.0 / (len(x3) + 1)), len(x3)) <> 1 THEN (1 - (2.0 / (len(x3) + 1))) / (1 - pow((2.0 / (len(x3) + 1)), len(x3))) * list_sum(list_transform(x3, lambda x, i: x * pow((2.0 / (len(x3) + 1)), len(x3) - i))) END AS ema_3_day,
       volatility_3_day
FROM (
  SELECT *,
         avg(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS sma_1_day,
         list(close::DOUBLE ORDER BY t, close) FILTER (WHERE close IS NOT NULL) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS x1,
         stddev_samp(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) / nullif(count(close) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW), 0) AS volatility_1_day,
         avg(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) AS sma_3_day,
         list(close::DOUBLE ORDER BY t, close) FILTER (WHERE close IS NOT NULL) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) AS x3,
         stddev_samp(close::DOUBLE) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) / nullif(count(close) OVER (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW), 0) AS volatility_3_day
  FROM (SELECT *, epoch_us(time) AS t FROM {bars} b)
)

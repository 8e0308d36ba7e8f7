-- For every minute bar, OHLCV over its instrument's rows in [t - 15 min, t].
SELECT time,
       first(open ORDER BY t, close NULLS FIRST, open NULLS FIRST) OVER w AS open,
       max(high) OVER w AS high,
       min(low) OVER w AS low,
       last(close ORDER BY t, close NULLS FIRST, open NULLS FIRST) OVER w AS close,
       (sum(volume) OVER w)::DOUBLE AS volume,
       currency_pair
FROM (SELECT *, epoch_us(time) AS t FROM {minutes} m WHERE time IS NOT NULL)
WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND CURRENT ROW)

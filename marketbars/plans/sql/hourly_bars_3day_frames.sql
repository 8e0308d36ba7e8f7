-- Size and earliest time of every hourly bar's trailing 3-day frame.
SELECT time, currency_pair,
       count(*) OVER w AS frame_rows,
       min(time) OVER w AS frame_start
FROM (SELECT *, epoch_us(time) AS t FROM hourly_bars)
WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW)

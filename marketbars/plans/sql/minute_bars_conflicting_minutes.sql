-- Instrument minutes stored with more than one distinct set of values.
SELECT currency_pair, time, sum(n) AS copies, count(*) AS variants, min(close) AS min_close, max(close) AS max_close
FROM (SELECT currency_pair, time, open, high, low, close, volume, count(*) AS n
      FROM minute_bars WHERE time IS NOT NULL GROUP BY ALL)
GROUP BY currency_pair, time
HAVING count(*) > 1

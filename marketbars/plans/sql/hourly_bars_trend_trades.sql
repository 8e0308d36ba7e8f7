-- Trades that hold an instrument while its close is above its 3-day average.
WITH bars AS (
  SELECT currency_pair, time, close, close::DOUBLE > sma_3_day AS held,
         row_number() OVER (PARTITION BY currency_pair ORDER BY time) AS i
  FROM {bars} h WHERE close IS NOT NULL
), entries AS (
  SELECT b.* FROM bars b LEFT JOIN bars p ON p.currency_pair = b.currency_pair AND p.i = b.i - 1
  WHERE b.held AND NOT coalesce(p.held, false)
), trades AS (
  SELECT e.currency_pair, e.time, e.close, e.i,
         (SELECT min(x.i) FROM bars x WHERE x.currency_pair = e.currency_pair AND x.i > e.i AND NOT x.held) AS exit_i,
         (SELECT max(x.i) FROM bars x WHERE x.currency_pair = e.currency_pair) AS last_i
  FROM entries e
)
SELECT t.currency_pair, t.time AS entry_time, t.close AS entry_close, x.time AS exit_time, x.close AS exit_close,
       coalesce(exit_i, last_i + 1) - t.i AS bars_held,
       x.close::DOUBLE / nullif(t.close::DOUBLE, 0) - 1 AS trade_return
FROM trades t LEFT JOIN bars x ON x.currency_pair = t.currency_pair AND x.i = t.exit_i

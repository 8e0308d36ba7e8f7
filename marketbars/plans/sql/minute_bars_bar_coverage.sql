-- Per resolution and instrument: intervals holding rows, bars (a row on the end) and missing bars.
WITH r AS (SELECT currency_pair, epoch_us(time) AS t FROM minute_bars WHERE time IS NOT NULL),
res AS (SELECT unnest([15, 30, 60, 1440])::BIGINT AS m),
e AS (
  SELECT m, currency_pair, t, t - (((t % (m * 60000000)) + (m * 60000000)) % (m * 60000000)) + m * 60000000 AS bar_end
  FROM r, res
  UNION ALL
  SELECT m, currency_pair, t, t FROM r, res WHERE ((t % (m * 60000000)) + (m * 60000000)) % (m * 60000000) = 0
),
per_end AS (SELECT m, currency_pair, bar_end, bool_or(t = bar_end) AS has_end FROM e GROUP BY ALL)
SELECT m::INTEGER AS resolution_minutes, currency_pair, count(*) AS intervals,
       count(*) FILTER (WHERE has_end) AS bars, count(*) FILTER (WHERE NOT has_end) AS missing_bars
FROM per_end GROUP BY ALL

-- Correlation of hourly returns of every two instruments in each UTC month.
WITH prices AS (
  SELECT currency_pair, epoch_us(time) AS t, max(close)::DOUBLE AS price FROM hourly_bars WHERE close IS NOT NULL GROUP BY ALL
), returns AS (
  SELECT a.currency_pair, a.t, a.price / b.price - 1 AS r
  FROM prices a JOIN prices b ON a.currency_pair = b.currency_pair AND a.t = b.t + 3600000000
  WHERE a.price <> 0 AND b.price <> 0
)
SELECT date_trunc('month', make_timestamp(a.t))::DATE AS month, a.currency_pair AS first_pair, b.currency_pair AS second_pair,
       count(*) AS shared_hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.t = b.t AND a.currency_pair < b.currency_pair
GROUP BY ALL HAVING count(*) >= 2

-- The 20 hourly bars after 2021-01-01 with the largest high-low swing, all instruments together.
SELECT (row_number() OVER (ORDER BY high_low_swing DESC, currency_pair, time))::INTEGER AS rank, *
FROM (SELECT *, 1 - low::DOUBLE / nullif(high::DOUBLE, 0) AS high_low_swing FROM {bars} b
      WHERE time > TIMESTAMPTZ '2021-01-01 00:00:00+00')
WHERE high_low_swing IS NOT NULL
QUALIFY rank <= 20

-- Daily bars after 2021-01-01 ranked by open / close descending, nulls last.
SELECT row_number() OVER (ORDER BY open_close_ratio DESC NULLS LAST, currency_pair, time) AS rank, *
FROM (SELECT *, 1 - low::DOUBLE / nullif(high::DOUBLE, 0) AS high_low_swing,
             open::DOUBLE / nullif(close::DOUBLE, 0) AS open_close_ratio
      FROM {bars} b WHERE time > TIMESTAMPTZ '2021-01-01 00:00:00+00')
ORDER BY rank

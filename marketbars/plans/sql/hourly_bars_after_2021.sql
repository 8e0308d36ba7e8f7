-- Hourly bars strictly after 2021-01-01 00:00 UTC.
SELECT * FROM hourly_bars WHERE time > TIMESTAMPTZ '2021-01-01 00:00:00+00'

-- Hourly bars with the larger and smaller of open and close, skipping nulls.
SELECT *, greatest(open, close) AS upper_bound, least(open, close) AS lower_bound FROM hourly_bars

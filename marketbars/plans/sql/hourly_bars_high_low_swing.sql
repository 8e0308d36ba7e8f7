-- Hourly bars with 1 - low / high in double, null on a zero high.
SELECT *, 1 - low::DOUBLE / nullif(high::DOUBLE, 0) AS high_low_swing FROM hourly_bars

-- Daily bars with open / close in double, null on a zero close.
SELECT *, open::DOUBLE / nullif(close::DOUBLE, 0) AS open_close_ratio FROM daily_bars

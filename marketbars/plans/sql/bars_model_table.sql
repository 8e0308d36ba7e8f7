-- 15-minute features with the latest bar of each coarser resolution at or before them, and the next close.
SELECT b.*,
       r30.time AS time_30min, r30.sma_1_day AS sma_1_day_30min, r30.ema_1_day AS ema_1_day_30min, r30.volatility_1_day AS volatility_1_day_30min, r30.sma_3_day AS sma_3_day_30min, r30.ema_3_day AS ema_3_day_30min, r30.volatility_3_day AS volatility_3_day_30min,
       r60.time AS time_60min, r60.sma_1_day AS sma_1_day_60min, r60.ema_1_day AS ema_1_day_60min, r60.volatility_1_day AS volatility_1_day_60min, r60.sma_3_day AS sma_3_day_60min, r60.ema_3_day AS ema_3_day_60min, r60.volatility_3_day AS volatility_3_day_60min,
       r1440.time AS time_1440min, r1440.sma_1_day AS sma_1_day_1440min, r1440.ema_1_day AS ema_1_day_1440min, r1440.volatility_1_day AS volatility_1_day_1440min, r1440.sma_3_day AS sma_3_day_1440min, r1440.ema_3_day AS ema_3_day_1440min, r1440.volatility_3_day AS volatility_3_day_1440min,
       n.close AS next_close
FROM {f15} b
ASOF LEFT JOIN {f30} r30 ON b.currency_pair = r30.currency_pair AND b.time >= r30.time
ASOF LEFT JOIN {f60} r60 ON b.currency_pair = r60.currency_pair AND b.time >= r60.time
ASOF LEFT JOIN {f1440} r1440 ON b.currency_pair = r1440.currency_pair AND b.time >= r1440.time
LEFT JOIN {f15} n ON n.currency_pair = b.currency_pair AND n.time = b.time + INTERVAL 15 MINUTE

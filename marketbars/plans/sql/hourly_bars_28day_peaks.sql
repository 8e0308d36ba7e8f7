-- Hourly bars with candle bounds and the unfiltered 28-day resistance peaks and support dips:
-- positions, in each row's frame list, of runs of equal values with strictly lower runs on both sides.
WITH framed AS (
  SELECT *,
         list(greatest(open, close)::DOUBLE ORDER BY t, close NULLS FIRST, open NULLS FIRST)
           FILTER (WHERE greatest(open, close) IS NOT NULL) OVER w AS ux,
         list(-least(open, close)::DOUBLE ORDER BY t, close NULLS FIRST, open NULLS FIRST)
           FILTER (WHERE least(open, close) IS NOT NULL) OVER w AS ly
  FROM (SELECT *, epoch_us(time) AS t FROM hourly_bars)
  WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 2419200000000 PRECEDING AND CURRENT ROW)
), runs AS (
  SELECT *,
         list_filter(range(0, greatest(len(ux) - 1, 0)), lambda j: ux[j + 2] <> ux[j + 1]) AS ue,
         list_filter(range(0, greatest(len(ly) - 1, 0)), lambda j: ly[j + 2] <> ly[j + 1]) AS le
  FROM framed
)
SELECT time, open, high, low, close, volume, currency_pair,
       greatest(open, close) AS upper_bound, least(open, close) AS lower_bound,
       list_transform(
         list_filter(range(1, len(ue)), lambda k: ux[ue[k] + 1] < ux[ue[k + 1] + 1] AND ux[ue[k + 1] + 2] < ux[ue[k + 1] + 1]),
         lambda k: ((ue[k] + 1 + ue[k + 1]) // 2)::INTEGER) AS peak_indices,
       list_transform(
         list_filter(range(1, len(le)), lambda k: ly[le[k] + 1] < ly[le[k + 1] + 1] AND ly[le[k + 1] + 2] < ly[le[k + 1] + 1]),
         lambda k: ((le[k] + 1 + le[k + 1]) // 2)::INTEGER) AS dip_indices
FROM runs

-- Bars with candle bounds and 28-day support and resistance, keeping only peaks whose run has at
-- least 3 bars and whose prominence within a 14-bar window (7 each way) is at least 0.001.
WITH framed AS (
  SELECT *,
         list(greatest(open, close)::DOUBLE ORDER BY t, close NULLS FIRST, open NULLS FIRST)
           FILTER (WHERE greatest(open, close) IS NOT NULL) OVER w AS ux,
         list(-least(open, close)::DOUBLE ORDER BY t, close NULLS FIRST, open NULLS FIRST)
           FILTER (WHERE least(open, close) IS NOT NULL) OVER w AS ly
  FROM (SELECT *, epoch_us(time) AS t FROM {bars} b)
  WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 2419200000000 PRECEDING AND CURRENT ROW)
), runs AS (
  SELECT *,
         list_filter(range(0, greatest(len(ux) - 1, 0)), lambda j: ux[j + 2] <> ux[j + 1]) AS ue,
         list_filter(range(0, greatest(len(ly) - 1, 0)), lambda j: ly[j + 2] <> ly[j + 1]) AS le
  FROM framed
), candidates AS (
  -- Plain peaks with plateaus of at least 3 bars, as struct(p, first, last) in 0-based positions.
  SELECT *,
         list_transform(
           list_filter(range(1, len(ue)), lambda k: ux[ue[k] + 1] < ux[ue[k + 1] + 1]
                       AND ux[ue[k + 1] + 2] < ux[ue[k + 1] + 1] AND ue[k + 1] - ue[k] >= 3),
           lambda k: (ue[k] + 1 + ue[k + 1]) // 2) AS uc,
         list_transform(
           list_filter(range(1, len(le)), lambda k: ly[le[k] + 1] < ly[le[k + 1] + 1]
                       AND ly[le[k + 1] + 2] < ly[le[k + 1] + 1] AND le[k + 1] - le[k] >= 3),
           lambda k: (le[k] + 1 + le[k + 1]) // 2) AS lc
  FROM runs
)
SELECT time, open, high, low, close, volume, currency_pair,
       greatest(open, close) AS upper_bound, least(open, close) AS lower_bound,
       list_transform(list_filter(uc, lambda p:
         ux[p + 1] - greatest(
           least(ux[p + 1], list_min(list_slice(list_reverse(list_slice(ux, greatest(p - 7, 0) + 1, p)), 1,
             coalesce(nullif(list_position(list_transform(list_reverse(list_slice(ux, greatest(p - 7, 0) + 1, p)), lambda v: v > ux[p + 1]), true), 0) - 1, 99)))),
           least(ux[p + 1], list_min(list_slice(list_slice(ux, p + 2, least(p + 7, len(ux) - 1) + 1), 1,
             coalesce(nullif(list_position(list_transform(list_slice(ux, p + 2, least(p + 7, len(ux) - 1) + 1), lambda v: v > ux[p + 1]), true), 0) - 1, 99))))
         ) >= 0.001), lambda p: p::INTEGER) AS peak_indices,
       list_transform(list_filter(lc, lambda p:
         ly[p + 1] - greatest(
           least(ly[p + 1], list_min(list_slice(list_reverse(list_slice(ly, greatest(p - 7, 0) + 1, p)), 1,
             coalesce(nullif(list_position(list_transform(list_reverse(list_slice(ly, greatest(p - 7, 0) + 1, p)), lambda v: v > ly[p + 1]), true), 0) - 1, 99)))),
           least(ly[p + 1], list_min(list_slice(list_slice(ly, p + 2, least(p + 7, len(ly) - 1) + 1), 1,
             coalesce(nullif(list_position(list_transform(list_slice(ly, p + 2, least(p + 7, len(ly) - 1) + 1), lambda v: v > ly[p + 1]), true), 0) - 1, 99))))
         ) >= 0.001), lambda p: p::INTEGER) AS dip_indices
FROM candidates

-- Text rows of routed csv files and workbooks typed as cleaned one-minute bars.
WITH rows AS (
  SELECT b."Time", b."Open", b."High", b."Low", b."Close", b."Volume", r.currency_pair, b.file_id, b.line_no
  FROM {lines} b JOIN {routed} r USING (file_id) WHERE r.extension = 'csv'
  UNION ALL
  SELECT b."Time", b."Open", b."High", b."Low", b."Close", b."Volume", r.currency_pair, b.file_id, b.row_no
  FROM {books} b JOIN {routed} r USING (file_id) WHERE r.extension = 'xlsx'
), trimmed AS (
  SELECT regexp_replace("Time", '^\s+|\s+$', '', 'g') AS t,
         regexp_replace("Open", '^\s+|\s+$', '', 'g') AS o,
         regexp_replace("High", '^\s+|\s+$', '', 'g') AS h,
         regexp_replace("Low", '^\s+|\s+$', '', 'g') AS l,
         regexp_replace("Close", '^\s+|\s+$', '', 'g') AS c,
         regexp_replace("Volume", '^\s+|\s+$', '', 'g') AS v,
         currency_pair, file_id, line_no
  FROM rows
)
SELECT CASE WHEN regexp_full_match(t, '[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(t, '%Y.%m.%d %H:%M')::TIMESTAMP END AS time,
       CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(o AS FLOAT) END AS open,
       CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(h AS FLOAT) END AS high,
       CASE WHEN regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(l AS FLOAT) END AS low,
       CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(c AS FLOAT) END AS close,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(v AS FLOAT) END AS volume,
       currency_pair, file_id, line_no
FROM trimmed

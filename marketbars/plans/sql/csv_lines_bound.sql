-- Data lines of every csv file as text fields bound by that file's own header.
SELECT file_id, line_no,
       CASE WHEN p_time > 0 THEN f[p_time] END AS "Time",
       CASE WHEN p_open > 0 THEN f[p_open] END AS "Open",
       CASE WHEN p_high > 0 THEN f[p_high] END AS "High",
       CASE WHEN p_low > 0 THEN f[p_low] END AS "Low",
       CASE WHEN p_close > 0 THEN f[p_close] END AS "Close",
       CASE WHEN p_volume > 0 THEN f[p_volume] END AS "Volume"
FROM (
  SELECT l.file_id, l.line_no, string_split(regexp_replace(l.line, chr(13) || '$', ''), ',') AS f,
         regexp_replace(l.line, chr(13) || '$', '') AS text, h.*
  FROM file_lines l JOIN {headers} h USING (file_id)
)
WHERE line_no <> header_no AND text <> '' AND text <> header

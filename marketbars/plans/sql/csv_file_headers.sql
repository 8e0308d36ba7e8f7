-- Header of every csv file (its lowest-numbered line, one trailing CR dropped) and name positions.
SELECT file_id, header, header_no,
       coalesce(list_position(names, 'time'), 0) AS p_time,
       coalesce(list_position(names, 'open'), 0) AS p_open,
       coalesce(list_position(names, 'high'), 0) AS p_high,
       coalesce(list_position(names, 'low'), 0) AS p_low,
       coalesce(list_position(names, 'close'), 0) AS p_close,
       coalesce(list_position(names, 'volume'), 0) AS p_volume,
       names
FROM (
  SELECT file_id, header, header_no,
         list_transform(string_split(header, ','),
                        lambda n: lower(regexp_replace(regexp_replace(n, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g'))) AS names
  FROM (
    SELECT l.file_id, regexp_replace(arg_min(line, line_no), chr(13) || '$', '') AS header, min(line_no) AS header_no
    FROM file_lines l
    JOIN (SELECT file_id FROM source_files WHERE NOT is_dir
          AND regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([^.]*)$', 1) = 'csv') f USING (file_id)
    GROUP BY l.file_id
  )
)

-- Every file of the raw listing with base name, stem, extension and depth.
SELECT file_id, path,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([^.]*)', 1) AS stem,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([^.]*)$', 1) AS extension,
       len(string_split(path, '/'))::INTEGER AS depth,
       size_bytes
FROM source_files WHERE NOT is_dir

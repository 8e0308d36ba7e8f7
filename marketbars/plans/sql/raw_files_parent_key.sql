-- Each file's parent folder name, without a currency_pair= prefix.
SELECT file_id,
       CASE WHEN starts_with(p, 'currency_pair=') THEN substr(p, 15) ELSE p END AS parent
FROM (SELECT file_id,
             CASE WHEN len(string_split(path, '/')) > 1 THEN string_split(path, '/')[-2] END AS p
      FROM source_files WHERE NOT is_dir)

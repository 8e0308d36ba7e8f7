-- The usable row of the latest changed file for each instrument and minute of typed raw rows.
SELECT time, open, high, low, close, volume, currency_pair, file_id,
       count(*) OVER (PARTITION BY currency_pair, time) AS row_count
FROM {cleaned} c JOIN (SELECT file_id, modified_at FROM source_files) f USING (file_id)
WHERE time IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency_pair, time ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1

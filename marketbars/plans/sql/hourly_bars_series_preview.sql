-- The first 20 rows of the hourly feature table by instrument, time, close and open.
SELECT (row_number() OVER (ORDER BY currency_pair NULLS FIRST, time NULLS FIRST,
                                    close NULLS FIRST, open NULLS FIRST))::INTEGER AS row_number, *
FROM {features}
ORDER BY row_number
LIMIT 20

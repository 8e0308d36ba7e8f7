-- Bars at 15, 30, 60 and 1440 minutes together, each straight from the minute rows.
SELECT 15 AS resolution_minutes, * FROM {r15} a
UNION ALL SELECT 30, * FROM {r30} b
UNION ALL SELECT 60, * FROM {r60} c
UNION ALL SELECT 1440, * FROM {r1440} d

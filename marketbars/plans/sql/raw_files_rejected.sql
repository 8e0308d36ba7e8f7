-- Routed files whose extension is neither csv nor xlsx, case-sensitive.
SELECT * FROM {routed} r WHERE extension NOT IN ('csv', 'xlsx')

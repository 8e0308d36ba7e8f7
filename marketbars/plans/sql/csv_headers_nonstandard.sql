-- csv files whose header is not the standard one, and whether the first six names keep the standard order.
SELECT file_id, header,
       coalesce(list_slice(names, 1, 6) = ['time', 'open', 'high', 'low', 'close', 'volume'], false) AS same_order
FROM {headers} h
WHERE header <> 'Time,Open,High,Low,Close,Volume'

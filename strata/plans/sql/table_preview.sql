-- The first twenty order events by file name.
SELECT source_file_name, payload.op AS op, payload.source.lsn AS lsn
FROM order_events ORDER BY source_file_name LIMIT 20

-- Recorded runs per layer and status with summed row counts.
SELECT pipeline_layer, status, count(*)::BIGINT AS runs, sum(records_read)::BIGINT AS records_read,
       sum(records_written)::BIGINT AS records_written, sum(records_failed)::BIGINT AS records_failed
FROM run_audit GROUP BY 1, 2

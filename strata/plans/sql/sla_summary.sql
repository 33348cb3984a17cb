-- SLA results per layer and status: runs, average and longest duration.
WITH sla AS (
    SELECT pipeline_layer,
           CASE pipeline_layer WHEN 'bronze' THEN 15.0 WHEN 'silver' THEN 20.0 WHEN 'gold' THEN 30.0 ELSE 30.0 END AS expected,
           (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS actual
    FROM run_audit WHERE status = 'SUCCESS' AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT pipeline_layer, CASE WHEN actual <= expected THEN 'MET' ELSE 'BREACHED' END AS sla_status,
       count(*)::BIGINT AS runs, round(avg(actual), 2)::DOUBLE AS avg_minutes, max(actual)::DOUBLE AS max_minutes
FROM sla GROUP BY 1, 2

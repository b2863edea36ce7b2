-- uses: events
SELECT date_trunc('hour', event_time) AS window_start,
       sum(CASE WHEN received_at <= date_trunc('hour', event_time) + INTERVAL 70 MINUTE THEN 1 ELSE 0 END) AS counted,
       sum(CASE WHEN received_at <= date_trunc('hour', event_time) + INTERVAL 70 MINUTE THEN 0 ELSE 1 END) AS dropped
FROM events GROUP BY 1

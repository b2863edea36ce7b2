-- uses: events
SELECT CAST(event_time AS DATE) AS day, count(*) AS events,
       sum(CASE WHEN received_at > event_time + INTERVAL 1 HOUR THEN 1 ELSE 0 END) AS late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM events GROUP BY 1

-- uses: events
SELECT CAST(event_time AS DATE) AS day,
       sum(CASE WHEN action = 'add' THEN 1 ELSE 0 END) AS adds,
       sum(CASE WHEN action = 'remove' THEN 1 ELSE 0 END) AS removes,
       count(DISTINCT actor) AS actors
FROM events GROUP BY 1

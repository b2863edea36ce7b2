-- uses: events
SELECT day, actor, events, rank FROM (
  SELECT day, actor, events, row_number() OVER (PARTITION BY day ORDER BY events DESC, actor) AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, actor, count(*) AS events FROM events GROUP BY 1, 2))
WHERE rank <= 10

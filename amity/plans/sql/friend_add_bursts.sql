-- uses: events
, added AS (SELECT actor, event_time AS t FROM events WHERE action = 'add'),
spans AS (
  SELECT a.actor, a.t, count(*) AS n
  FROM (SELECT DISTINCT actor, t FROM added) a JOIN added b ON b.actor = a.actor AND b.t >= a.t AND b.t < a.t + INTERVAL 24 HOUR
  GROUP BY a.actor, a.t
)
SELECT s.actor AS user_id, (SELECT count(*) FROM added x WHERE x.actor = s.actor) AS adds,
       max(n) AS peak_adds, arg_max(t, (n, -epoch_us(t))) AS peak_start
FROM spans s GROUP BY s.actor

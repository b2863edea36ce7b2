pair_steps AS (
  SELECT user_a, user_b, NULL::TIMESTAMP AS moment, 'add' AS action, NULL::BIGINT AS actor FROM fpairs
  UNION ALL
  SELECT user_a, user_b, event_time, action, actor FROM (
    SELECT *, row_number() OVER (PARTITION BY user_a, user_b, event_time ORDER BY event_id DESC) AS rn FROM events)
  WHERE rn = 1
),
turning_points AS (
  SELECT * FROM (
    SELECT *, coalesce(lag(action) OVER (PARTITION BY user_a, user_b ORDER BY moment NULLS FIRST), 'remove') AS before FROM pair_steps)
  WHERE action <> before
),
periods AS (
  SELECT s.user_a, s.user_b, s.moment AS valid_from, s.actor AS started_by,
         min(e.moment) AS valid_to, arg_min(e.actor, e.moment) AS ended_by
  FROM turning_points s
  LEFT JOIN turning_points e ON e.user_a = s.user_a AND e.user_b = s.user_b AND e.action = 'remove' AND (s.moment IS NULL OR e.moment > s.moment)
  WHERE s.action = 'add'
  GROUP BY s.user_a, s.user_b, s.moment, s.actor
)

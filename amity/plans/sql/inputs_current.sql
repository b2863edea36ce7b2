latest AS (
  SELECT user_a, user_b, action, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY user_a, user_b ORDER BY event_time DESC, event_id DESC) AS rn
    FROM events) WHERE rn = 1
),
current AS (
  SELECT coalesce(p.user_a, l.user_a) AS user_a, coalesce(p.user_b, l.user_b) AS user_b,
         l.event_time AS since
  FROM fpairs p FULL OUTER JOIN latest l ON p.user_a = l.user_a AND p.user_b = l.user_b
  WHERE (l.action IS NULL AND p.user_a IS NOT NULL) OR l.action = 'add'
),
cur_edges AS (
  SELECT user_a AS user_id, user_b AS friend_id FROM current
  UNION ALL SELECT user_b, user_a FROM current
),
cur_common AS (
  SELECT c.user_a, c.user_b, x.friend_id AS w
  FROM current c
  JOIN cur_edges x ON x.user_id = c.user_a
  JOIN cur_edges y ON y.user_id = c.user_b AND y.friend_id = x.friend_id
)

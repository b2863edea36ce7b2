-- uses: edges, requested
, listed AS (SELECT friend_id AS c, count(*) AS n FROM edges GROUP BY friend_id),
shared AS (
  SELECT r.user_a, r.user_b, x.friend_id AS c
  FROM requested r
  JOIN edges x ON x.user_id = r.user_a
  JOIN edges y ON y.user_id = r.user_b AND y.friend_id = x.friend_id
)
SELECT r.user_a, r.user_b, count(s.c) AS shared, coalesce(sum(1.0 / ln(l.n)), 0.0) AS score
FROM requested r
LEFT JOIN shared s ON s.user_a = r.user_a AND s.user_b = r.user_b
LEFT JOIN listed l ON l.c = s.c
GROUP BY r.user_a, r.user_b

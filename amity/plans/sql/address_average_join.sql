-- uses: edges, profiles
, averages AS (
  SELECT e.user_id, CAST(sum(a.age) // count(a.age) AS BIGINT) AS avg_friend_age
  FROM edges e JOIN ages a ON a.user_id = e.friend_id
  WHERE a.age IS NOT NULL
  GROUP BY e.user_id
)
SELECT coalesce(p.user_id, v.user_id) AS user_id,
       CASE WHEN p.user_id IS NOT NULL THEN p.street || ',' || p.city || ',' || p.state END AS address,
       v.avg_friend_age
FROM profiles p FULL OUTER JOIN averages v ON p.user_id = v.user_id

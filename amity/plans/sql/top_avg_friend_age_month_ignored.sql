-- uses: edges, profiles
, averages AS (
  SELECT e.user_id, CAST(sum(a.age_month_ignored) // count(a.age_month_ignored) AS BIGINT) AS avg_friend_age
  FROM edges e JOIN ages a ON a.user_id = e.friend_id
  WHERE a.age_month_ignored IS NOT NULL
  GROUP BY e.user_id
)
SELECT v.user_id, p.street || ',' || p.city || ',' || p.state AS address, v.avg_friend_age
FROM averages v LEFT JOIN profiles p ON p.user_id = v.user_id
ORDER BY v.avg_friend_age DESC, v.user_id
LIMIT 15

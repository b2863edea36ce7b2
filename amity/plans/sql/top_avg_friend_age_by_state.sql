-- uses: edges, profiles
, averages AS (
  SELECT e.user_id, CAST(sum(a.age) // count(a.age) AS BIGINT) AS avg_friend_age
  FROM edges e JOIN ages a ON a.user_id = e.friend_id WHERE a.age IS NOT NULL GROUP BY e.user_id
)
SELECT state, user_id, avg_friend_age, rank FROM (
  SELECT regexp_replace(p.state, '^\s+|\s+$', '', 'g') AS state, v.user_id, v.avg_friend_age,
         row_number() OVER (PARTITION BY regexp_replace(p.state, '^\s+|\s+$', '', 'g')
                            ORDER BY v.avg_friend_age DESC, v.user_id) AS rank
  FROM averages v JOIN profiles p ON p.user_id = v.user_id)
WHERE rank <= 15

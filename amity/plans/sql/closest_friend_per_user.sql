-- uses: edges
, counted AS (
  SELECT p.user_a, p.user_b, count(f.c) AS mutual_count
  FROM fpairs p LEFT JOIN fcommon f ON f.user_a = p.user_a AND f.user_b = p.user_b
  GROUP BY p.user_a, p.user_b
),
both_ways AS (
  SELECT user_a AS user_id, user_b AS friend_id, mutual_count FROM counted
  UNION ALL SELECT user_b, user_a, mutual_count FROM counted
)
SELECT user_id, friend_id, mutual_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, friend_id) AS rn
  FROM both_ways) WHERE rn = 1

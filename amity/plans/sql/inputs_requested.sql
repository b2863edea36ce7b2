requested AS (
  SELECT DISTINCT least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b
  FROM pair_requests
  WHERE user_b IS NOT NULL AND user_a <> user_b
)

-- uses: edges
, counted AS (
  SELECT p.user_a, p.user_b, count(f.c) AS mutual_count
  FROM fpairs p LEFT JOIN fcommon f ON f.user_a = p.user_a AND f.user_b = p.user_b
  GROUP BY p.user_a, p.user_b
)
SELECT mutual_count, count(*) AS pairs FROM counted GROUP BY mutual_count

-- uses: edges
, tri AS (
  SELECT f.user_a, f.user_b, f.c AS user_c FROM fcommon f
  WHERE f.c > f.user_b
    AND EXISTS (SELECT 1 FROM fpairs p WHERE p.user_a = f.user_a AND p.user_b = f.c)
    AND EXISTS (SELECT 1 FROM fpairs p WHERE p.user_a = f.user_b AND p.user_b = f.c)
)
SELECT (SELECT count(*) FROM tri) AS triangles, (SELECT count(*) FROM fpairs) AS edges

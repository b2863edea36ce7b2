-- uses: edges
, tri AS (
  SELECT f.user_a, f.user_b, f.c AS user_c FROM fcommon f
  WHERE f.c > f.user_b
    AND EXISTS (SELECT 1 FROM fpairs p WHERE p.user_a = f.user_a AND p.user_b = f.c)
    AND EXISTS (SELECT 1 FROM fpairs p WHERE p.user_a = f.user_b AND p.user_b = f.c)
),
member AS (SELECT user_a AS u FROM tri UNION ALL SELECT user_b FROM tri UNION ALL SELECT user_c FROM tri),
deg AS (SELECT u, count(*) AS degree FROM (SELECT user_a AS u FROM fpairs UNION ALL SELECT user_b FROM fpairs) GROUP BY u),
per AS (
  SELECT d.u AS user_id, d.degree, coalesce(t.n, 0) AS triangles
  FROM deg d LEFT JOIN (SELECT u, count(*) AS n FROM member GROUP BY u) t ON t.u = d.u
)
SELECT user_id, degree, triangles, 2.0 * triangles / (degree * (degree - 1)) AS coefficient
FROM per WHERE degree >= 2

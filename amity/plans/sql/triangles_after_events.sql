-- uses: edges, events, current
, deg AS (SELECT user_id, count(*) AS degree FROM cur_edges GROUP BY user_id),
tri AS (SELECT user_a, user_b, w FROM cur_common WHERE w > user_b),
member AS (SELECT user_a AS u FROM tri UNION ALL SELECT user_b FROM tri UNION ALL SELECT w FROM tri)
SELECT d.user_id, d.degree, coalesce(t.n, 0) AS triangles
FROM deg d LEFT JOIN (SELECT u, count(*) AS n FROM member GROUP BY u) t ON t.u = d.user_id

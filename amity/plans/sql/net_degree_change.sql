-- uses: edges, events, current
, b AS (SELECT u, count(*) AS n FROM (SELECT user_a AS u FROM fpairs UNION ALL SELECT user_b FROM fpairs) GROUP BY u),
a AS (SELECT u, count(*) AS n FROM (SELECT user_a AS u FROM current UNION ALL SELECT user_b FROM current) GROUP BY u)
SELECT coalesce(b.u, a.u) AS user_id, coalesce(b.n, 0) AS friends_before, coalesce(a.n, 0) AS friends_after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS change
FROM b FULL OUTER JOIN a ON a.u = b.u

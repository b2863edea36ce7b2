-- uses: edges, profiles, requested
SELECT f.user_a, f.user_b,
       list(coalesce(p.name || ':' || p.state, 'null') ORDER BY f.c) AS labels
FROM fcommon f
JOIN requested r ON f.user_a = r.user_a AND f.user_b = r.user_b
LEFT JOIN profiles p ON p.user_id = f.c
GROUP BY f.user_a, f.user_b

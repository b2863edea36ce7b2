-- uses: edges, events, current
SELECT coalesce(p.user_a, c.user_a) AS user_a, coalesce(p.user_b, c.user_b) AS user_b,
       CASE WHEN p.user_a IS NULL THEN 'added' ELSE 'removed' END AS change
FROM fpairs p FULL OUTER JOIN current c ON p.user_a = c.user_a AND p.user_b = c.user_b
WHERE p.user_a IS NULL OR c.user_a IS NULL

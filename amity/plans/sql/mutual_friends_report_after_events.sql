-- uses: edges, requested, events, current
SELECT c.user_a, c.user_b, c.user_a || ',' || c.user_b || chr(9) || string_agg(c.w::VARCHAR, ',' ORDER BY c.w) AS line
FROM cur_common c JOIN requested r ON r.user_a = c.user_a AND r.user_b = c.user_b
GROUP BY 1, 2

-- uses: edges, requested, events, current
SELECT c.user_a, c.user_b, list_sort(list(c.w)) AS mutual_friends
FROM cur_common c JOIN requested r ON r.user_a = c.user_a AND r.user_b = c.user_b
GROUP BY 1, 2

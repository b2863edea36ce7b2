-- uses: edges, requested
SELECT f.user_a, f.user_b, list_sort(list(f.c)) AS mutual_friends
FROM fcommon f JOIN requested r ON f.user_a = r.user_a AND f.user_b = r.user_b
GROUP BY f.user_a, f.user_b

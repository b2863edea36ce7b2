-- uses: edges
SELECT p.user_a, p.user_b FROM fpairs p
WHERE NOT EXISTS (SELECT 1 FROM fcommon f WHERE f.user_a = p.user_a AND f.user_b = p.user_b)

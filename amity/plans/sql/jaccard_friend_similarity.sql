-- uses: edges
, deg AS (SELECT user_id, count(*) AS d FROM edges GROUP BY user_id),
counted AS (
  SELECT p.user_a, p.user_b, count(f.c) AS shared
  FROM fpairs p LEFT JOIN fcommon f ON f.user_a = p.user_a AND f.user_b = p.user_b
  GROUP BY p.user_a, p.user_b
)
SELECT c.user_a, c.user_b, c.shared, da.d + db.d - c.shared AS union_size,
       c.shared / (da.d + db.d - c.shared) AS similarity
FROM counted c JOIN deg da ON da.user_id = c.user_a JOIN deg db ON db.user_id = c.user_b

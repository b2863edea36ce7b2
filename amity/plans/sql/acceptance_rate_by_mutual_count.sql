-- uses: edges
, mutual AS (
  SELECT s.user_id, s.candidate_id, count(*) AS n
  FROM (SELECT DISTINCT user_id, candidate_id FROM suggestion_outcomes) s
  JOIN edges x ON x.user_id = s.user_id
  JOIN edges y ON y.user_id = s.candidate_id AND y.friend_id = x.friend_id
  GROUP BY 1, 2
),
answered AS (
  SELECT coalesce(m.n, 0) AS mc, s.accepted
  FROM suggestion_outcomes s
  LEFT JOIN mutual m ON m.user_id = s.user_id AND m.candidate_id = s.candidate_id
  WHERE s.accepted IS NOT NULL
)
SELECT CASE WHEN mc = 0 THEN '0' WHEN mc = 1 THEN '1' WHEN mc = 2 THEN '2'
            WHEN mc <= 5 THEN '3-5' WHEN mc <= 10 THEN '6-10' ELSE '11+' END AS bucket,
       count(*) AS suggestions, sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS accepted,
       sum(CASE WHEN accepted THEN 1 ELSE 0 END) / count(*) AS rate
FROM answered GROUP BY 1

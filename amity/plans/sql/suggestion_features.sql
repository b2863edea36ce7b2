-- uses: edges, profiles
, deg AS (SELECT user_id, count(*) AS d FROM edges GROUP BY user_id),
mutual AS (
  SELECT s.user_id, s.candidate_id, count(*) AS n
  FROM (SELECT DISTINCT user_id, candidate_id FROM suggestion_outcomes) s
  JOIN edges x ON x.user_id = s.user_id
  JOIN edges y ON y.user_id = s.candidate_id AND y.friend_id = x.friend_id
  GROUP BY 1, 2
)
SELECT s.suggestion_id, coalesce(m.n, 0) AS mutual_count,
       EXISTS (SELECT 1 FROM edges e WHERE e.user_id = s.user_id AND e.friend_id = s.candidate_id)
         AND EXISTS (SELECT 1 FROM edges e WHERE e.user_id = s.candidate_id AND e.friend_id = s.user_id) AS already_friends,
       CASE WHEN pu.user_id IS NOT NULL AND pc.user_id IS NOT NULL
            THEN regexp_replace(pu.state, '^\s+|\s+$', '', 'g') = regexp_replace(pc.state, '^\s+|\s+$', '', 'g') END AS same_state,
       abs(au.age - ac.age) AS age_gap,
       coalesce(du.d, 0) AS user_degree, coalesce(dc.d, 0) AS candidate_degree, s.accepted
FROM suggestion_outcomes s
LEFT JOIN mutual m ON m.user_id = s.user_id AND m.candidate_id = s.candidate_id
LEFT JOIN profiles pu ON pu.user_id = s.user_id
LEFT JOIN profiles pc ON pc.user_id = s.candidate_id
LEFT JOIN ages au ON au.user_id = s.user_id
LEFT JOIN ages ac ON ac.user_id = s.candidate_id
LEFT JOIN deg du ON du.user_id = s.user_id
LEFT JOIN deg dc ON dc.user_id = s.candidate_id

-- uses: edges
SELECT reason, count(*) AS lines
FROM (SELECT DISTINCT file_name, line_no, reason FROM adj_reason WHERE reason IS NOT NULL)
GROUP BY reason

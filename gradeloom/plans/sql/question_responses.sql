-- Each sitting's score on every standard question that its file asked.
SELECT course_id, path, email, version, question, max(score) AS score
FROM score_cells
WHERE question IS NOT NULL
GROUP BY ALL

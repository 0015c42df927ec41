-- Each student's best score at each problem of a file.
SELECT course_id, path, email, problem_id, version, max(score) AS score
FROM counted_attempts
GROUP BY ALL

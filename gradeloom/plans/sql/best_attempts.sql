-- Each student's best attempt at each problem of a file, the earliest row among equals.
SELECT course_id, path, email, problem_id,
    max(score) AS score, count(*) AS tries, first(row_no ORDER BY score DESC, row_no) AS row_no
FROM counted_attempts
GROUP BY course_id, path, email, problem_id

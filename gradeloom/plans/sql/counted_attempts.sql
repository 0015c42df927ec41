-- The attempts that count towards a grade, each once.
SELECT DISTINCT course_id, path, row_no, email, problem_id,
    problem_title, version, score, submitted_at
FROM judged_attempts
WHERE valid AND email IS NOT NULL AND problem_id IS NOT NULL

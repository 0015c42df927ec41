-- Logins whose lines in a quiz import file disagree.
SELECT course_id, user_id, count(*) AS lines, count(*) - count(points) AS blank_lines,
    min(points) AS lowest, max(points) AS highest
FROM grade_quiz
WHERE user_id IS NOT NULL
GROUP BY course_id, user_id
HAVING count(DISTINCT [round(points, 9)]) > 1

-- Quiz results of gradebook students at four levels.
WITH students AS (
    SELECT faculty, course_id, practical, row_no, max(best_total) AS total
    FROM student_emails
    LEFT JOIN best_quiz_totals USING (course_id, email)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
)
SELECT
    CASE grouping(faculty, course_id, practical)
        WHEN 0 THEN 'practical' WHEN 1 THEN 'course' WHEN 3 THEN 'faculty' ELSE 'all'
    END AS level,
    faculty, course_id, practical, count(*) AS students, count(total) AS scored,
    count(*) FILTER (round(total, 9) >= 0.5) AS passed, avg(total) AS mean_total
FROM students
GROUP BY ROLLUP (faculty, course_id, practical)
HAVING count(*) > 0

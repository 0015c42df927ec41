-- People in exports whose results reach no student.
WITH people AS (
    SELECT 'problem_scores' AS source, course_id, path, email AS person, count(*) AS export_rows
    FROM problem_scores ANTI JOIN student_emails USING (course_id, email) GROUP BY ALL
    UNION ALL
    SELECT 'total_scores', course_id, path, user_id, count(*)
    FROM total_scores ANTI JOIN student_emails USING (course_id, user_id) GROUP BY ALL
)
SELECT source, course_id, path, person,
    CASE
        WHEN person IS NULL THEN 'no_key'
        WHEN source = 'problem_scores' AND NOT EXISTS (
            SELECT 1 FROM roster r WHERE r.course_id = p.course_id AND r.email = p.person
        ) THEN 'not_in_roster'
        ELSE 'not_in_gradebook'
    END AS cause,
    export_rows
FROM people p

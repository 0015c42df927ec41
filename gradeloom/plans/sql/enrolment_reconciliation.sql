-- Where each email of a course is known.
WITH emails AS (
    SELECT course_id, email FROM roster
    UNION SELECT course_id, email FROM attendance
    UNION SELECT course_id, email FROM quiz_attempts
),
flags AS (
    SELECT *,
        EXISTS (FROM roster t WHERE t.course_id = e.course_id AND t.email = e.email) AS in_roster,
        EXISTS (FROM student_emails t WHERE t.course_id = e.course_id AND t.email = e.email)
            AS in_gradebook,
        EXISTS (FROM attendance t WHERE t.course_id = e.course_id AND t.email = e.email)
            AS on_sheet,
        EXISTS (
            FROM parse_attendance t
            WHERE t.course_id = e.course_id AND t.email = e.email AND present
        ) AS marked_present,
        EXISTS (FROM quiz_attempts t WHERE t.course_id = e.course_id AND t.email = e.email)
            AS submitted
    FROM emails e WHERE email IS NOT NULL
)
SELECT *, in_roster AND in_gradebook AND on_sheet AND marked_present AND submitted AS consistent
FROM flags

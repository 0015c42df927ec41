-- Join keys that occur more than once in a course.
WITH entries AS (
    SELECT course_id, 'gradebook.user_id' AS key_name, user_id AS key_value, [section] AS found
    FROM gradebook WHERE row_no >= 2
    UNION ALL SELECT course_id, 'roster.user_id', user_id, [email] FROM roster
    UNION ALL SELECT course_id, 'roster.email', email, [user_id] FROM roster
    UNION ALL SELECT course_id, 'timetable.practical', practical, [slot] FROM timetable_slots
    UNION ALL
    SELECT course_id, 'attendance.email', email,
        [CAST(present AS VARCHAR), time_out, CAST(student_num AS VARCHAR)]
    FROM parse_attendance
)
SELECT course_id, key_name, key_value,
    count(*) AS occurrences, count(DISTINCT found) > 1 AS conflicting
FROM entries
WHERE key_value IS NOT NULL
GROUP BY course_id, key_name, key_value
HAVING occurrences > 1

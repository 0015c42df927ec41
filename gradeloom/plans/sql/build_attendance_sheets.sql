-- The lines of the blank attendance sheets.
SELECT course_id, practical,
    row_number() OVER (PARTITION BY course_id, practical ORDER BY row_no, roster_row) - 1
        AS line_no,
    email, roster_user_id AS user_id, student_num, '' AS present, '' AS time_out, '' AS comments
FROM student_emails
WHERE practical IS NOT NULL

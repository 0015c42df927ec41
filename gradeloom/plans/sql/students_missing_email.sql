-- Class list rows without an email.
SELECT course_id, row_no, roster_row, timetable_row, g.student, g.user_id,
    student_num, practical, slot, IF(roster_row IS NULL, 'not_in_roster', 'blank_email') AS cause
FROM class_list JOIN gradebook g USING (course_id, row_no)
WHERE email IS NULL

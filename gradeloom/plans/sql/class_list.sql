-- Students with their roster lines and timetable slots.
SELECT course_id, s.row_no, roster_row, t.row_no AS timetable_row, email,
    roster_user_id AS user_id, student_num, practical, slot
FROM student_emails s LEFT JOIN timetable_slots t USING (course_id, practical)

-- The outcome of the three rules for each attempt and attendance line.
SELECT course_id, path, row_no, email, problem_id, score, submitted_at,
    present, student_num, cutoff, reasons, valid
FROM judged_attempts

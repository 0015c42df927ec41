-- The courses whose quiz has a column with points.
SELECT course_id, col_no, header, points_possible
FROM resolve_assignments
WHERE kind = 'quiz' AND status = 'ok'

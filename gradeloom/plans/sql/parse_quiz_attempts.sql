-- The typed attempt log.
SELECT course_id, path, row_no, email, problem_id,
    day, hour, version, slot_start, score, submitted_at
FROM typed_attempts

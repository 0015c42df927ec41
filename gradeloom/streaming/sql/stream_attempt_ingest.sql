-- Each attempt once, typed, and marked if it cannot be read.
SELECT DISTINCT course_id, path, row_no, email, problem_id, version, slot_start, score,
    submitted_at,
    slot_start IS NULL OR score IS NULL OR submitted_at IS NULL OR version NOT IN ('1', '2', '3')
        AS quarantined
FROM typed_attempts

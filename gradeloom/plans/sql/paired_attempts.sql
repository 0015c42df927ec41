-- Every attempt beside each attendance line of its submitter and its course's settings.
SELECT a.*, l.present, l.student_num,
    coalesce(
        CAST(a.slot_start AS DATE) + CAST(l.time_out AS TIME), a.slot_start + INTERVAL 1 HOUR
    ) AS due_at,
    due_at + to_microseconds(
        CAST(round(IF(isfinite(c.grace_seconds), c.grace_seconds, 0) * 1e6) AS BIGINT)
    ) AS cutoff,
    NOT coalesce(l.present, FALSE) AS absent,
    a.version IS DISTINCT FROM CASE
        WHEN (l.student_num % 10 + 10) % 10 <= 3 THEN '1'
        WHEN (l.student_num % 10 + 10) % 10 <= 6 THEN '2'
        WHEN l.student_num IS NOT NULL THEN '3'
    END AS wrong_version,
    coalesce(c.enforce_attendance, TRUE) AS enforce_attendance,
    coalesce(c.enforce_version, TRUE) AS enforce_version,
    r.reason IS NOT NULL AS rejected
FROM typed_attempts a
LEFT JOIN parse_attendance l ON l.course_id = a.course_id AND l.email = a.email
LEFT JOIN courses c ON c.course_id = a.course_id
LEFT JOIN rejected_quiz_files r ON r.course_id = a.course_id AND r.path = a.path

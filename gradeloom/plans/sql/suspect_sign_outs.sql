-- Sign-out times outside a slot that the student sat.
SELECT DISTINCT course_id, path, email, CAST(CAST(due_at AS TIME) AS VARCHAR) AS time_out,
    CAST(date_diff('second', slot_start, due_at) AS INTEGER) AS seconds_into_slot,
    CASE
        WHEN seconds_into_slot + 43200 BETWEEN 0 AND 3600 THEN 'twelve_hours_off'
        WHEN seconds_into_slot - 43200 BETWEEN 0 AND 3600 THEN 'twelve_hours_off'
        WHEN seconds_into_slot < 0 THEN 'before_slot'
        ELSE 'after_slot'
    END AS finding
FROM paired_attempts
WHERE due_at NOT BETWEEN slot_start AND slot_start + INTERVAL 1 HOUR

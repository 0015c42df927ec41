-- Attendance lines with a typed mark and sign-out time.
SELECT course_id, sheet, row_no, email, student_num,
    coalesce(
        left(present_raw, 1) IN ('y', 'Y')
            OR lower(present_raw) = 'true'
            OR regexp_full_match(present_raw, '1(\.0+)?'),
        FALSE
    ) AS present,
    CASE
        WHEN regexp_full_match(time_out_raw, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN CAST(TRY_CAST(time_out_raw AS TIME) AS VARCHAR)
    END AS time_out,
    coalesce(time_out_raw, '') <> '' AND time_out IS NULL AS bad_time_out
FROM attendance

-- The practical and slot of each timetable line.
SELECT course_id, row_no, left(section_raw, 7) AS practical, left(day_raw, 1) AS day,
    CASE
        WHEN regexp_full_match(time_raw, '(0?[1-9]|1[0-2]):[0-5]\d [AaPp][Mm]')
        THEN CAST(date_part('hour', try_strptime(upper(time_raw), '%I:%M %p')) AS INTEGER)
    END AS hour,
    day || '.' || hour AS slot
FROM timetable

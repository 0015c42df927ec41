-- The emails to invite to each slot.
SELECT course_id, slot,
    CAST(row_number() OVER (PARTITION BY course_id ORDER BY slot) AS INTEGER) AS slot_no,
    coalesce(code, '') || ' 2022F - QUIZ ' || slot AS banner,
    count(email) AS invited,
    coalesce(string_agg(email, ', ' ORDER BY row_no, roster_row, timetable_row), '') AS emails
FROM class_list LEFT JOIN courses USING (course_id)
WHERE slot IS NOT NULL
GROUP BY course_id, slot, code

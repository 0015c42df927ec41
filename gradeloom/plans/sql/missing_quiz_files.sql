-- Slots and versions that present students should have sat, without a file that can be graded.
WITH expected AS (
    SELECT course_id, slot,
        CASE WHEN (l.student_num % 10 + 10) % 10 IN (0, 1, 2, 3) THEN '1'
            WHEN (l.student_num % 10 + 10) % 10 IN (4, 5, 6) THEN '2'
            ELSE '3' END AS version,
        count(DISTINCT email) AS students,
        count(DISTINCT email) FILTER (best_total IS NULL) AS without_total
    FROM class_list
    JOIN parse_attendance l USING (course_id, email)
    LEFT JOIN best_quiz_totals USING (course_id, email)
    WHERE present AND l.student_num IS NOT NULL AND slot IS NOT NULL
    GROUP BY ALL
),
files AS (
    SELECT DISTINCT course_id, path, day || '.' || hour AS slot, version, reason
    FROM typed_attempts LEFT JOIN rejected_quiz_files USING (course_id, path)
)
SELECT course_id, slot, version,
    CASE WHEN slot[1] NOT BETWEEN '0' AND '9' THEN 'unresolved'
        WHEN count(reason) > 0 THEN 'rejected'
        ELSE 'missing' END AS finding,
    students, without_total, count(reason) AS rejected_files
FROM expected LEFT JOIN files USING (course_id, slot, version)
GROUP BY course_id, slot, version, students, without_total
HAVING count(reason) = count(path) AND (finding <> 'unresolved' OR without_total > 0)

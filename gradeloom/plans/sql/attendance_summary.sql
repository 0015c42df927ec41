-- Counts of each attendance sheet's lines.
WITH submitters AS (SELECT DISTINCT course_id, email, TRUE AS submitted FROM quiz_attempts)
SELECT course_id, sheet, count(*) AS listed, count(*) FILTER (l.present) AS present,
    count(time_out) AS signed_out, count(*) FILTER (bad_time_out) AS bad_time_outs,
    count(*) FILTER (l.present AND submitted IS NULL) AS present_no_attempt,
    count(*) FILTER (NOT l.present AND submitted) AS absent_with_attempt
FROM parse_attendance l LEFT JOIN submitters USING (course_id, email)
GROUP BY course_id, sheet

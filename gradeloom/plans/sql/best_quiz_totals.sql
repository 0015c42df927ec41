-- Each person's best total in a course, and how many files they have a total in.
SELECT course_id, email, max(total) AS best_total, count(*) AS sittings
FROM sitting_totals
GROUP BY course_id, email

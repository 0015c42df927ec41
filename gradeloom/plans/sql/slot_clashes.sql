-- Logins with the same slot in several courses.
SELECT user_id, slot, count(DISTINCT course_id) AS course_count,
    list_sort(list(DISTINCT course_id)) AS course_ids
FROM class_list
WHERE user_id IS NOT NULL AND slot IS NOT NULL
GROUP BY user_id, slot
HAVING course_count > 1

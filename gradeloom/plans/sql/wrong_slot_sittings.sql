-- Sittings of invited people outside all their slots.
WITH invited AS (
    SELECT course_id, email, list_sort(list(DISTINCT slot)) AS invited_slots
    FROM class_list WHERE slot IS NOT NULL GROUP BY course_id, email
),
sat AS (
    SELECT course_id, path, email, day || '.' || hour AS file_slot,
        count(DISTINCT row_no) AS attempts
    FROM typed_attempts WHERE day IS NOT NULL GROUP BY ALL
)
SELECT course_id, path, email, file_slot, invited_slots, attempts,
    bool_or(list_contains(invited_slots, file_slot)) OVER (PARTITION BY course_id, email)
        AS also_sat_own
FROM sat JOIN invited USING (course_id, email)
QUALIFY NOT list_contains(invited_slots, file_slot)

-- Roster emails within one edit of an unknown submitter's, found by comparing every pair. The
-- built-in distance counts bytes, so it only narrows the pairs down; edits count code points.
WITH folded AS (
    SELECT *,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM (
        SELECT course_id, email, TRUE AS known FROM roster
        UNION
        SELECT course_id, email, FALSE FROM quiz_attempts ANTI JOIN roster USING (course_id, email)
    )
    WHERE email IS NOT NULL
),
places AS (
    SELECT u.course_id, u.email, k.email AS roster_email, u.text AS typed, k.text AS meant,
        unnest(range(length(u.text) + 1)) AS place
    FROM folded u JOIN folded k ON k.course_id = u.course_id
    WHERE NOT u.known AND k.known AND levenshtein(u.text, k.text) <= 4
),
matches AS (
    SELECT DISTINCT course_id, email, roster_email, IF(typed = meant, 0, 1) AS distance
    FROM places
    WHERE left(typed, place) = left(meant, place) AND (
        substr(typed, place + 2) IN (substr(meant, place + 1), substr(meant, place + 2))
        OR substr(typed, place + 1) = substr(meant, place + 2)
    )
)
SELECT course_id, email, roster_email, distance
FROM folded LEFT JOIN matches USING (course_id, email)
WHERE NOT known

-- Each sitting beside the course's total at the place that matches its place in its own version.
WITH marked AS (
    SELECT *, round(total, 9) AS mark FROM sitting_totals
),
placed AS (
    SELECT *,
        rank() OVER (PARTITION BY course_id, version ORDER BY mark) - 1
            + count(*) OVER (PARTITION BY course_id, version, mark) / 2 AS below,
        count(*) OVER (PARTITION BY course_id, version) AS in_version,
        count(*) OVER (PARTITION BY course_id) AS in_course,
        row_number() OVER (PARTITION BY course_id ORDER BY mark) AS place
    FROM marked
)
SELECT own.course_id, own.path, own.email, own.version, own.total, pooled.mark AS equated_total
FROM placed own
JOIN placed pooled ON pooled.course_id = own.course_id
    AND pooled.place = CAST(ceil(own.below * own.in_course / own.in_version) AS BIGINT)

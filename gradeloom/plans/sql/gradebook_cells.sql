-- Every gradebook cell as text and as a number.
WITH texts AS (
    SELECT course_id, row_no, user_id,
        CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS col_no, unnest(cells) AS cell_raw
    FROM gradebook
)
SELECT *,
    TRY_CAST(regexp_extract(cell_raw, '^ *(-?[0-9]{1,9}(\.[0-9]{1,9})?) *$', 1) AS DOUBLE) AS points
FROM texts

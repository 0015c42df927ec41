-- Gradebook students beside each roster line of their login.
SELECT g.*, r.row_no AS roster_row, r.email, r.user_id AS roster_user_id,
    nullif(regexp_extract(section, 'F-(PRA[0-9]{4})-2022', 1), '') AS practical,
    CAST(TRY_CAST(round_even(integration_id, 0) AS BIGINT) AS VARCHAR) AS student_num
FROM gradebook g LEFT JOIN roster r ON r.course_id = g.course_id AND r.user_id = g.user_id
WHERE g.row_no >= 2

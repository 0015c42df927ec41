"""Join and grouping keys. Matching is exact, and null keys never match."""

COURSE_KEY = ["course_id"]
FILE = ["course_id", "path"]
PROBLEM_KEY = ["course_id", "path", "problem_id"]
SITTING_KEY = ["course_id", "path", "email"]
ANSWER_KEY = ["course_id", "path", "email", "problem_id"]
PERSON_KEY = ["course_id", "email"]
LOGIN_KEY = ["course_id", "user_id"]
STUDENT_ROW_KEY = ["course_id", "row_no"]
COLUMN_KEY = ["course_id", "col_no"]
CELL_KEY = ["course_id", "row_no", "col_no"]
PRACTICAL_KEY = ["course_id", "practical"]
SHEET_KEY = ["course_id", "sheet"]
SLOT_KEY = ["course_id", "slot"]

-- However the attempts arrive, the stored totals end up as those of the whole log.
SELECT * FROM best_quiz_totals

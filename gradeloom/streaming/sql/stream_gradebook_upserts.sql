-- However the runs arrive, the stored gradebook ends up as if they had been applied in order.
SELECT * FROM upsert_gradebook

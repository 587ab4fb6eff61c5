-- The serving table: numeric nulls 0, stored labels attached.
SELECT * FROM serving

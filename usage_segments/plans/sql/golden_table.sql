-- The golden table: usage LEFT JOIN international with the membership flag.
SELECT * FROM golden

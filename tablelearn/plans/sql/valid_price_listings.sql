-- Rows whose price is present and non-zero.
SELECT * FROM houses WHERE precio IS NOT NULL AND precio <> 0

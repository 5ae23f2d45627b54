-- A lossless CSV round trip gives back the table itself.
SELECT * FROM houses

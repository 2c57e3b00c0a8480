-- With no device or time bound given: every reading as stored.
SELECT * FROM readings

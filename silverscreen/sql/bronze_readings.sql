-- The readings of the standing tracker bronze table.
SELECT * FROM readings WHERE origin = 'bronze'

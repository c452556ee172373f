-- The readings of the waiting tracker messages.
SELECT * FROM readings WHERE origin = 'raw'

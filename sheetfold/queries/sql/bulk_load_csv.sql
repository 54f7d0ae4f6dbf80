WITH $loading
SELECT * FROM loaded

SELECT * FROM managers

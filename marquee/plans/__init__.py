"""Jobs: each takes a session and a table folder and returns the result DataFrame."""

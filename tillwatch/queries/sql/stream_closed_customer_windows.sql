SELECT * FROM closed_windows

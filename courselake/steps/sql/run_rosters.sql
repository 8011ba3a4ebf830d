SELECT * FROM roster_of

SELECT * FROM courses

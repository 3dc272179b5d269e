SELECT name FROM dept

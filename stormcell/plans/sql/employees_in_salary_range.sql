SELECT name FROM employee WHERE salary BETWEEN 9000 AND 10000

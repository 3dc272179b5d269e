SELECT id, name, salary, manager, birthyear, startyear FROM employee

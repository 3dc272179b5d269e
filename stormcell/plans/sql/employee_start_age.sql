SELECT id, name, startyear - birthyear AS age_started FROM employee

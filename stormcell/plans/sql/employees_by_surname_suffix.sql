SELECT id, name FROM employee WHERE contains(lower(name), 'son,')

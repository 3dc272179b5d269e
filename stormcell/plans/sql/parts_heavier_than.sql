SELECT id, name, color FROM parts
WHERE weight > (SELECT weight FROM parts WHERE id = (SELECT min(id) FROM parts))

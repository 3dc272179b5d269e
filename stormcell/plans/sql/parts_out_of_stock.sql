SELECT name FROM parts WHERE qoh = 0

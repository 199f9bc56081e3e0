SELECT * FROM characteristics

WITH ${moves}
SELECT * FROM moves

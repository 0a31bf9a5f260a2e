-- uses: entries
SELECT * FROM entries WHERE ahead < 0

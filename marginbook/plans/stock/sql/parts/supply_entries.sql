-- uses: entries
SELECT * FROM entries WHERE ahead BETWEEN -28 AND 34

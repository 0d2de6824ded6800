-- One row per distinct station row and candidate cell, empty cells kept.
SELECT workbook, sheet_row, annee, tour, num_circ, c.header AS header, c.votes AS votes
FROM (SELECT DISTINCT ON (workbook, sheet_row) * FROM muni_stations), UNNEST(candidates) AS t(c)

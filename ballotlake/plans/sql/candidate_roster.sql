-- Distinct non-empty cleaned names of all workbook headers.
SELECT DISTINCT regexp_replace(regexp_replace(c.header, '^(M\. |Mme )', ''), '^\s+|\s+$', '', 'g') AS name
FROM muni_stations, UNNEST(candidates) AS t(c)
WHERE regexp_replace(regexp_replace(c.header, '^(M\. |Mme )', ''), '^\s+|\s+$', '', 'g') <> ''

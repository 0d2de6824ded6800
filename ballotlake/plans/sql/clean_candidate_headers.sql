-- Every distinct header cleaned into full, family and given names.
WITH h AS (
    SELECT DISTINCT c.header AS header FROM muni_stations, UNNEST(candidates) AS t(c)
), f AS (
    SELECT header, regexp_replace(regexp_replace(header, '^(M\. |Mme )', ''), '^\s+|\s+$', '', 'g') AS full_name FROM h
), w AS (
    SELECT header, full_name, list_filter(string_split_regex(full_name, '\s+'), lambda x: x <> '') AS words FROM f
)
SELECT header, full_name,
       array_to_string(list_filter(words, lambda x: upper(x) = x AND lower(x) <> x), ' ') AS last_name,
       array_to_string(list_filter(words, lambda x: NOT (upper(x) = x AND lower(x) <> x)), ' ') AS first_name
FROM w

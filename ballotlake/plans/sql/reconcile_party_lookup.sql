-- Roster lines without a lookup entry ('missing') and lookup rows naming no roster line ('extra').
WITH roster AS (
    SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS name FROM roster_lines
), entries AS (SELECT name FROM roster WHERE name <> '')
SELECT 'missing' AS status, name, NULL::VARCHAR AS party_label
FROM entries WHERE name NOT IN (SELECT full_name FROM party_lookup)
UNION ALL
SELECT 'extra' AS status, full_name AS name, party_label
FROM party_lookup WHERE full_name NOT IN (SELECT name FROM entries)

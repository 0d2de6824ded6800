-- Trimmed, non-empty roster names with their line counts and first line.
SELECT name, count(*)::BIGINT AS lines, min(line_no)::BIGINT AS first_line
FROM (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS name FROM roster_lines)
WHERE name <> ''
GROUP BY name

-- Current row per station (latest received_at, then greatest source_file) and its count of distinct rows.
WITH versions AS (
    SELECT election_year, election_round, code_departement, code_commune, code_bvote, count(*) AS versions
    FROM (SELECT DISTINCT * FROM pres_stations)
    GROUP BY ALL
), ranked AS (
    SELECT election_year, election_round, code_departement, code_commune, code_bvote, source_file, received_at,
           row_number() OVER (PARTITION BY election_year, election_round, code_departement, code_commune, code_bvote
                              ORDER BY received_at DESC, source_file DESC) AS rn
    FROM pres_stations
)
SELECT r.election_year, r.election_round, r.code_departement, r.code_commune, r.code_bvote,
       r.source_file, r.received_at, v.versions::BIGINT AS versions
FROM ranked r JOIN versions v USING (election_year, election_round, code_departement, code_commune, code_bvote)
WHERE r.rn = 1

WITH current AS (
    SELECT DISTINCT ON (election_year, election_round, code_departement, code_commune, code_bvote) *
    FROM pres_stations
    ORDER BY received_at DESC, source_file DESC),
held AS (SELECT DISTINCT election_year, election_round FROM pres_stations),
known AS (
    SELECT election_year, code_departement, code_commune, code_bvote,
           arg_max(coalesce(code_circonscription, -1), election_round) AS district, arg_max(inscrits, election_round) AS registered
    FROM current GROUP BY ALL)
SELECT k.election_year, h.election_round, k.code_departement, k.code_commune, k.code_bvote,
       nullif(k.district, -1) AS district_code, k.registered,
       EXISTS (SELECT 1 FROM current c WHERE c.election_year = k.election_year AND c.election_round = h.election_round
               AND c.code_departement = k.code_departement) AS department_delivered
FROM known k JOIN held h USING (election_year)
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.election_year = k.election_year AND c.election_round = h.election_round
                  AND c.code_departement = k.code_departement AND c.code_commune = k.code_commune AND c.code_bvote = k.code_bvote)

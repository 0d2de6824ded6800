-- Rows and distinct stations per department whose label contains 'capitale', case ignored.
SELECT code_departement, libelle_departement, count(*)::BIGINT AS rows,
       count(DISTINCT (election_year, election_round, code_commune, code_bvote))::BIGINT AS stations
FROM pres_stations
WHERE contains(lower(libelle_departement), 'capitale')
GROUP BY ALL

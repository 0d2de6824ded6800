-- District number read from the leading digits of each distinct label, compared with the code.
SELECT code_departement, libelle_circonscription, code_circonscription,
       TRY_CAST(NULLIF(regexp_extract(libelle_circonscription, '^([0-9]+)', 1), '') AS INTEGER) AS parsed_code,
       TRY_CAST(NULLIF(regexp_extract(libelle_circonscription, '^([0-9]+)', 1), '') AS INTEGER) = code_circonscription AS consistent
FROM (SELECT DISTINCT code_departement, libelle_circonscription, code_circonscription FROM pres_stations)

"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query's SQL runs over the raw tables registered as views under their
own names. Short queries live in ``sql/<query>.sql``; the slot-based ones
are assembled below from the station-slot rule (12 numbered slot groups).
The test suite runs each against DuckDB and compares with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

from ballotlake.schemas import MAX_SLOTS, slot_column

SQL_DIR = Path(__file__).with_name("sql")

KEY = "election_year, election_round, code_departement, code_commune, code_bvote"
STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def strip(expr: str) -> str:
    return STRIP.format(expr)


# Current station rows: latest received_at, then greatest source_file.
CURRENT = f"""current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY received_at DESC, source_file DESC) AS rn
        FROM pres_stations)
    WHERE rn = 1)"""


def slots(source: str, extra: str = "") -> str:
    """Filled slots of a station table, one row per station and slot."""
    parts = []
    for i in range(1, MAX_SLOTS + 1):
        panel, sex, nom, prenom, voix, pct = (
            slot_column(n, i) for n in ("no_panneau", "sexe", "nom", "prenom", "voix", "pct_voix_ins")
        )
        parts.append(
            f"SELECT {KEY}{extra}, {i} AS slot, {panel} AS panel, {sex} AS sex, "
            f"{nom} AS nom, {prenom} AS prenom, {voix} AS voix, {pct} AS pct "
            f"FROM {source} WHERE {nom} IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


VOTE_SUM = " + ".join(f"coalesce({slot_column('voix', i)}, 0)" for i in range(1, MAX_SLOTS + 1))
COMPLETE = " AND ".join(
    f"({slot_column('nom', i)} IS NULL OR {slot_column('voix', i)} IS NOT NULL)" for i in range(1, MAX_SLOTS + 1)
)

PRESIDENTIAL_CANDIDATE_ROWS = f"""
WITH {CURRENT}
SELECT {KEY}, slot, panel, sex, nom AS last_name, prenom AS first_name, voix AS votes
FROM ({slots('current')})
"""

CHECK_STATION_BALANCES = f"""
WITH {CURRENT}, f AS (
    SELECT {KEY},
        coalesce(inscrits = votants + abstentions, false) AS reg_ok,
        coalesce(votants = exprimes + blancs + nuls, false) AS voters_ok,
        coalesce(({VOTE_SUM}) = exprimes, false) AS votes_ok,
        {COMPLETE} AS complete_ok,
        code_circonscription IS NOT NULL AS district_ok,
        (({VOTE_SUM}) - exprimes)::BIGINT AS votes_gap
    FROM current)
SELECT * FROM f WHERE NOT (reg_ok AND voters_ok AND votes_ok AND complete_ok AND district_ok)
"""

CHECK_STATION_PERCENTAGES = f"""
WITH {CURRENT}, s AS ({slots('current', ', inscrits')})
SELECT {KEY}, slot,
    TRY_CAST(replace(pct, ',', '.') AS DECIMAL(7,2)) AS pct_parsed,
    CASE WHEN voix IS NOT NULL AND inscrits <> 0
         THEN TRY_CAST(((2 * voix * 10000 + inscrits) // (2 * inscrits))::DECIMAL(20,0) / 100 AS DECIMAL(7,2)) END AS pct_expected,
    TRY_CAST(replace(pct, ',', '.') AS DECIMAL(7,2)) =
    CASE WHEN voix IS NOT NULL AND inscrits <> 0
         THEN TRY_CAST(((2 * voix * 10000 + inscrits) // (2 * inscrits))::DECIMAL(20,0) / 100 AS DECIMAL(7,2)) END AS agrees
FROM s
"""

STATION_TURNOUT_OUTLIERS = f"""
WITH {CURRENT}, t AS (
    SELECT {KEY}, code_circonscription, votants / inscrits AS turnout
    FROM current WHERE inscrits > 0 AND code_circonscription IS NOT NULL
), g AS (
    SELECT election_year, election_round, code_departement, code_circonscription,
           avg(turnout) AS m, stddev_pop(turnout) AS sd
    FROM t GROUP BY ALL)
SELECT t.election_year, t.election_round, t.code_departement, t.code_commune, t.code_bvote,
       t.code_circonscription AS district_code, t.turnout, g.m AS district_mean, (t.turnout - g.m) / g.sd AS z
FROM t JOIN g USING (election_year, election_round, code_departement, code_circonscription)
WHERE g.sd > 0 AND abs(t.turnout - g.m) > 3 * g.sd
"""

_VOIX_CHANGED = " + ".join(
    f"(CASE WHEN c.{slot_column('voix', i)} IS NOT DISTINCT FROM f.{slot_column('voix', i)} THEN 0 ELSE 1 END)"
    for i in range(1, MAX_SLOTS + 1)
)

STATION_REVISIONS = f"""
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY {KEY} ORDER BY received_at DESC, source_file DESC) AS rc,
        row_number() OVER (PARTITION BY {KEY} ORDER BY received_at ASC, source_file ASC) AS rf
    FROM pres_stations
), v AS (
    SELECT election_year, election_round, code_departement, code_commune, code_bvote, count(*) AS versions
    FROM (SELECT DISTINCT * FROM pres_stations) GROUP BY ALL)
SELECT c.election_year, c.election_round, c.code_departement, c.code_commune, c.code_bvote,
       v.versions::BIGINT AS versions, f.received_at AS first_received, c.received_at AS current_received,
       c.exprimes - f.exprimes AS valid_delta, c.votants - f.votants AS voters_delta,
       ({_VOIX_CHANGED})::INTEGER AS slots_changed
FROM (SELECT * FROM ranked WHERE rc = 1) c
JOIN (SELECT * FROM ranked WHERE rf = 1) f USING ({KEY})
JOIN v USING ({KEY})
WHERE v.versions > 1
"""

RECODE_PRESIDENTIAL_PARTY = f"""
WITH s AS ({slots('pres_stations')}),
n AS (SELECT DISTINCT election_year, election_round, slot, {strip('nom')} AS raw FROM s),
h AS (SELECT DISTINCT election_year, election_round, slot, coalesce(a.canonical, raw) AS last_name
      FROM n LEFT JOIN name_aliases a ON a.variant = raw)
SELECT election_year, election_round, slot, h.last_name, sp.party_label,
       coalesce(sp.party_label, h.last_name) AS fallback_label, sp.party_label IS NOT NULL AS matched
FROM h LEFT JOIN surname_parties sp ON sp.last_name = h.last_name
"""

CANDIDATE_TOTALS = f"""
WITH {CURRENT},
s AS ({slots('current')}),
n AS (SELECT s.*, coalesce(a.canonical, {strip('nom')}) AS last_name, {strip('prenom')} AS first_name
      FROM s LEFT JOIN name_aliases a ON a.variant = {strip('nom')}),
v AS (SELECT election_year, election_round, sum(coalesce(exprimes, 0)) AS valid FROM current GROUP BY ALL),
c AS (SELECT election_year, election_round, last_name, first_name,
             coalesce(sum(coalesce(voix, 0)), 0)::BIGINT AS votes,
             count(DISTINCT ({KEY}))::BIGINT AS stations
      FROM n GROUP BY ALL)
SELECT c.*, CASE WHEN v.valid > 0 THEN c.votes / v.valid END AS share
FROM c JOIN v USING (election_year, election_round)
"""


def district_results(area_filter: str, district_cols: str, source: str = "pres_stations") -> str:
    """Long results per district and candidate over current rows (optionally one area)."""
    return f"""
WITH filtered AS (SELECT * FROM {source} {area_filter}),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY received_at DESC, source_file DESC) AS rn
        FROM filtered) WHERE rn = 1 AND code_circonscription IS NOT NULL),
tot AS (SELECT election_year, election_round, {district_cols},
               sum(coalesce(inscrits, 0))::BIGINT AS registered, sum(coalesce(votants, 0))::BIGINT AS voters,
               sum(coalesce(exprimes, 0))::BIGINT AS valid,
               sum(coalesce(blancs, 0) + coalesce(nuls, 0))::BIGINT AS blank_null
        FROM cur GROUP BY ALL),
s AS ({slots('cur', ', ' + district_cols)}),
n AS (SELECT s.*, coalesce(a.canonical, {strip('nom')}) AS last_name, {strip('prenom')} AS first_name
      FROM s LEFT JOIN name_aliases a ON a.variant = {strip('nom')}),
v AS (SELECT election_year, election_round, {district_cols}, last_name, first_name,
             coalesce(sum(coalesce(voix, 0)), 0)::BIGINT AS votes
      FROM n GROUP BY ALL)
SELECT v.*, sp.party_label, tot.registered, tot.voters, tot.valid, tot.blank_null
FROM v JOIN tot USING (election_year, election_round, {district_cols})
LEFT JOIN surname_parties sp ON sp.last_name = v.last_name
"""


CLEAN_PRESIDENTIAL_BODY = district_results(
    "WHERE contains(lower(libelle_departement), 'capitale')", "code_circonscription"
)
CLEAN_PRESIDENTIAL = f"""
SELECT 'Presidentielle' AS election_type, election_year, election_round, code_circonscription AS district_code,
       last_name, first_name, party_label, registered, voters, valid, blank_null, votes
FROM ({CLEAN_PRESIDENTIAL_BODY})
"""

NATIONAL_DISTRICT_RESULTS = f"""
SELECT election_year, election_round, code_departement AS department_code, code_circonscription AS district_code,
       last_name, first_name, party_label, registered, voters, valid, blank_null, votes
FROM ({district_results('', 'code_departement, code_circonscription')})
"""

# Stations without a district number are in district -1 until the end.
RESULTS_ON_CURRENT_DISTRICTS = f"""
WITH {CURRENT},
own AS (SELECT code_departement, code_commune, code_bvote, arg_max(code_circonscription, election_round) AS district
        FROM current WHERE code_circonscription IS NOT NULL AND election_year = (SELECT max(election_year) FROM pres_stations)
        GROUP BY ALL),
most AS (SELECT code_departement, code_commune, arg_max(district, (n, -district)) AS district
         FROM (SELECT code_departement, code_commune, district, count(*) AS n FROM own GROUP BY ALL) GROUP BY ALL),
placed AS (SELECT c.* REPLACE (coalesce(o.district, m.district, -1) AS code_circonscription)
           FROM current c LEFT JOIN own o USING (code_departement, code_commune, code_bvote)
           LEFT JOIN most m ON m.code_departement = c.code_departement AND m.code_commune = c.code_commune)
SELECT election_year, election_round, code_departement AS department_code, nullif(code_circonscription, -1) AS district_code,
       last_name, first_name, party_label, registered, voters, valid, blank_null, votes
FROM ({district_results('', 'code_departement, code_circonscription', 'placed')})
"""

BELLWETHER_STATIONS = f"""
WITH {CURRENT},
national AS ({CANDIDATE_TOTALS}),
s AS ({slots('current', ', exprimes')}),
own AS (SELECT {KEY}, coalesce(a.canonical, {strip('nom')}) AS last_name, {strip('prenom')} AS first_name,
               sum(coalesce(voix, 0)) / any_value(exprimes) AS share
        FROM s LEFT JOIN name_aliases a ON a.variant = {strip('nom')} WHERE exprimes > 0 GROUP BY ALL),
gaps AS (SELECT c.election_year, c.election_round, c.code_departement, c.code_commune, c.code_bvote,
                sum(abs(coalesce(own.share, 0) - n.share)) / 2 AS gap
         FROM current c JOIN national n USING (election_year, election_round)
         LEFT JOIN own ON own.election_year = c.election_year AND own.election_round = c.election_round
              AND own.code_departement = c.code_departement AND own.code_commune = c.code_commune AND own.code_bvote = c.code_bvote
              AND own.last_name = n.last_name AND own.first_name IS NOT DISTINCT FROM n.first_name
         WHERE c.exprimes > 0 GROUP BY ALL),
stations AS (SELECT code_departement, code_commune, code_bvote, count(*)::INT AS rounds, avg(gap) AS mean_gap, max(gap) AS worst_gap
             FROM gaps GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY rounds DESC, round(mean_gap, 10), code_departement, code_commune, code_bvote) AS rank FROM stations
"""

DEPARTMENT_PARTY_TOTALS = f"""
WITH nat AS ({NATIONAL_DISTRICT_RESULTS}),
val AS (SELECT election_year, election_round, department_code, sum(valid)::BIGINT AS valid
        FROM (SELECT DISTINCT election_year, election_round, department_code, district_code, valid FROM nat)
        GROUP BY ALL),
p AS (SELECT election_year, election_round, department_code, party_label, sum(votes)::BIGINT AS votes,
             count(DISTINCT (last_name, first_name))::BIGINT AS candidates
      FROM nat GROUP BY ALL)
SELECT p.election_year, p.election_round, p.department_code, p.party_label, p.votes, val.valid,
       CASE WHEN val.valid > 0 THEN p.votes / val.valid ELSE 0.0 END AS share, p.candidates
FROM p JOIN val USING (election_year, election_round, department_code)
"""

MUNI_NAMES = f"""
    SELECT *, list_filter(string_split_regex(full_name, '\\s+'), lambda x: x <> '') AS words FROM (
        SELECT *, {strip("regexp_replace(header, '^(M\\. |Mme )', '')")} AS full_name FROM cells)"""
MUNI_SPLIT = """
    SELECT * EXCLUDE (words),
        array_to_string(list_filter(words, lambda x: upper(x) = x AND lower(x) <> x), ' ') AS raw_last,
        array_to_string(list_filter(words, lambda x: NOT (upper(x) = x AND lower(x) <> x)), ' ') AS first_name
    FROM named"""

CLEAN_MUNICIPAL = f"""
WITH rows AS (SELECT DISTINCT ON (workbook, sheet_row) * FROM muni_stations WHERE num_circ IS NOT NULL),
tot AS (SELECT annee, tour, num_circ,
               sum(coalesce(nb_inscr, 0))::BIGINT AS registered, sum(coalesce(nb_votant, 0))::BIGINT AS voters,
               sum(coalesce(nb_exprim, 0))::BIGINT AS valid,
               sum(coalesce(nb_bl_nul, coalesce(nb_blanc, 0) + coalesce(nb_nul, 0)))::BIGINT AS blank_null
        FROM rows GROUP BY ALL),
cells AS (SELECT annee, tour, num_circ, c.header AS header, c.votes AS votes FROM rows, UNNEST(candidates) AS t(c)),
named AS ({MUNI_NAMES}),
split AS ({MUNI_SPLIT}),
fixed AS (SELECT split.*, coalesce(a.canonical, raw_last) AS last_name FROM split LEFT JOIN name_aliases a ON a.variant = raw_last),
v AS (SELECT annee, tour, num_circ, last_name, first_name, coalesce(sum(coalesce(votes, 0)), 0)::BIGINT AS votes
      FROM fixed GROUP BY ALL),
pl AS (SELECT DISTINCT full_name, party_label FROM party_lookup)
SELECT 'Municipales' AS election_type, v.annee AS election_year, v.tour AS election_round, v.num_circ AS district_code,
       v.last_name, v.first_name, pl.party_label, tot.registered, tot.voters, tot.valid, tot.blank_null, v.votes
FROM v JOIN tot USING (annee, tour, num_circ)
LEFT JOIN pl ON pl.full_name = v.last_name || ' ' || v.first_name
"""

LOOKUP_MUNICIPAL_PARTY = f"""
WITH cells AS (SELECT DISTINCT c.header AS header FROM muni_stations, UNNEST(candidates) AS t(c)),
named AS ({MUNI_NAMES}),
split AS ({MUNI_SPLIT}),
fixed AS (SELECT split.*, coalesce(a.canonical, raw_last) AS last_name FROM split LEFT JOIN name_aliases a ON a.variant = raw_last),
g AS (SELECT last_name, first_name, count(DISTINCT header)::BIGINT AS headers FROM fixed GROUP BY ALL),
pl AS (SELECT DISTINCT full_name, party_label FROM party_lookup)
SELECT g.last_name, g.first_name, g.last_name || ' ' || g.first_name AS lookup_name, pl.party_label, g.headers
FROM g LEFT JOIN pl ON pl.full_name = g.last_name || ' ' || g.first_name
"""

HARMONIZE_LAST_NAMES = f"""
WITH s AS ({slots('pres_stations')}),
cells AS (SELECT DISTINCT c.header AS header FROM muni_stations, UNNEST(candidates) AS t(c)),
named AS ({MUNI_NAMES}),
split AS ({MUNI_SPLIT}),
names AS (SELECT {strip('nom')} AS last_name FROM s UNION SELECT raw_last FROM split)
SELECT n.last_name, coalesce(a.canonical, n.last_name) AS canonical,
       coalesce(a.canonical, n.last_name) IS DISTINCT FROM n.last_name AS changed
FROM (SELECT DISTINCT last_name FROM names) n LEFT JOIN name_aliases a ON a.variant = n.last_name
"""

UNION_RESULTS = f"""
SELECT * FROM ({CLEAN_PRESIDENTIAL}) UNION ALL SELECT * FROM ({CLEAN_MUNICIPAL})
"""

CONTEST_STATISTICS = f"""
SELECT election_type, election_year, election_round, district_code,
       max(registered) AS registered, max(registered) - max(voters) AS abstentions, max(voters) AS voters,
       max(valid) AS valid, max(blank_null) AS blank_null, count(*)::BIGINT AS candidates,
       coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM ({UNION_RESULTS}) GROUP BY ALL
"""

TURNOUT_CHANGE = f"""
WITH c AS (SELECT *, CASE WHEN registered > 0 THEN voters / registered ELSE 0.0 END AS turnout FROM ({CONTEST_STATISTICS}))
SELECT election_type, election_year, election_round, district_code, turnout,
       lag(election_year) OVER w AS previous_year, turnout - lag(turnout) OVER w AS change
FROM c WINDOW w AS (PARTITION BY election_type, election_round, district_code ORDER BY election_year)
"""

CANDIDATE_PARTY_HISTORY = f"""
SELECT last_name, first_name, min(election_year) AS first_year, max(election_year) AS last_year,
       count(DISTINCT (election_type, election_year, election_round, district_code))::BIGINT AS contests,
       count(DISTINCT party_label)::BIGINT AS parties,
       arg_min(party_label, (election_year, election_round, party_label)) FILTER (WHERE party_label IS NOT NULL) AS first_party,
       coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM ({UNION_RESULTS}) GROUP BY ALL
"""

FOLD = "strip_accents(lower(rtrim({0})))"


def fold(expr: str) -> str:
    return FOLD.format(expr)


RESOLVE_CANDIDATE_IDS = f"""
WITH inc AS (SELECT DISTINCT last_name, first_name FROM ({UNION_RESULTS})),
m AS (SELECT i.last_name, i.first_name, count(p.candidate_id)::BIGINT AS matches, max(p.candidate_id) AS any_id
      FROM inc i LEFT JOIN prior_candidates p
        ON {fold('p.last_name')} = {fold('i.last_name')} AND {fold('p.first_name')} = {fold('i.first_name')}
      GROUP BY ALL)
SELECT last_name, first_name, matches, CASE WHEN matches = 1 THEN any_id END AS candidate_id,
       CASE WHEN matches = 1 THEN 'matched' WHEN matches = 0 THEN 'new' ELSE 'ambiguous' END AS outcome
FROM m
"""

CANDIDATES = f"""
    SELECT last_name, first_name,
           arg_min(party_label, (election_year, election_round, party_label)) FILTER (WHERE party_label IS NOT NULL) AS party,
           arg_min(election_year, (election_year, election_round, party_label)) FILTER (WHERE party_label IS NOT NULL) AS first_year
    FROM long GROUP BY ALL"""

UNRESOLVED_VOTES = f"""
WITH long AS ({UNION_RESULTS}),
c AS ({CANDIDATES}),
r AS ({RESOLVE_CANDIDATE_IDS}),
rej AS (SELECT r.last_name, r.first_name,
               CASE WHEN outcome = 'ambiguous' THEN 'ambiguous' WHEN outcome = 'new' AND c.party IS NULL THEN 'no_party' END AS reason
        FROM r JOIN c ON r.last_name IS NOT DISTINCT FROM c.last_name AND r.first_name IS NOT DISTINCT FROM c.first_name)
SELECT l.election_type, l.election_year, l.election_round, l.district_code, l.last_name, l.first_name, l.votes, rej.reason
FROM long l JOIN rej ON l.last_name IS NOT DISTINCT FROM rej.last_name AND l.first_name IS NOT DISTINCT FROM rej.first_name WHERE rej.reason IS NOT NULL
"""

# Vote facts of a load into an empty warehouse seeded with prior_candidates.
LOADED = f"""
WITH long AS ({UNION_RESULTS}),
c AS ({CANDIDATES}),
r AS ({RESOLVE_CANDIDATE_IDS}),
res AS (
    SELECT r.last_name AS in_last, r.first_name AS in_first,
           CASE WHEN r.outcome = 'matched' THEN p.last_name ELSE r.last_name END AS last_name,
           CASE WHEN r.outcome = 'matched' THEN p.first_name ELSE r.first_name END AS first_name,
           CASE WHEN r.outcome = 'matched' THEN p.party_label ELSE c.party END AS party_label
    FROM r JOIN c ON r.last_name IS NOT DISTINCT FROM c.last_name AND r.first_name IS NOT DISTINCT FROM c.first_name LEFT JOIN prior_candidates p ON p.candidate_id = r.candidate_id
    WHERE r.outcome = 'matched' OR (r.outcome = 'new' AND c.party IS NOT NULL))
SELECT l.election_type, l.election_year, l.election_round, l.district_code, res.last_name, res.first_name,
       res.party_label, sum(l.votes)::BIGINT AS votes, max(l.registered) AS registered,
       max(l.registered) - max(l.voters) AS abstentions, max(l.voters) AS voters, max(l.valid) AS valid,
       max(l.blank_null) AS blank_null
FROM long l JOIN res ON res.in_last IS NOT DISTINCT FROM l.last_name AND res.in_first IS NOT DISTINCT FROM l.first_name
GROUP BY ALL
"""

ELECTION_FACTS = f"""
SELECT election_type, election_year, election_round, district_code, party_label, votes, registered, voters, valid
FROM ({LOADED})
"""

ELECTION_FACTS_FULL = f"""
SELECT election_type, election_year, election_round, district_code, party_label, votes, registered, abstentions,
       voters, valid, blank_null
FROM ({LOADED})
"""

SPLIT_BY_ROUND = f"""
SELECT * EXCLUDE (election_round) FROM ({ELECTION_FACTS_FULL}) WHERE election_round = 1
"""

PARTY_RESULTS = f"""
SELECT election_type, election_year, election_round, district_code, party_label, sum(votes)::BIGINT AS votes,
       max(registered) AS registered, max(voters) AS voters, max(valid) AS valid,
       CASE WHEN max(valid) > 0 THEN sum(votes) / max(valid) ELSE 0.0 END AS vote_share,
       CASE WHEN max(registered) > 0 THEN max(voters) / max(registered) ELSE 0.0 END AS turnout
FROM ({LOADED}) GROUP BY ALL
"""

FINAL_ROUND = f"""
SELECT election_type, election_year, district_code, max(election_round) AS final_round,
       count(DISTINCT election_round)::BIGINT AS rounds
FROM ({PARTY_RESULTS}) GROUP BY ALL
"""

DISTRICT_WINNERS = f"""
WITH pr AS ({PARTY_RESULTS}),
y AS (SELECT max(election_year) AS election_year FROM pr WHERE election_type = 'Presidentielle'),
latest AS (SELECT pr.* FROM pr JOIN y USING (election_year) WHERE election_type = 'Presidentielle'),
f AS (SELECT district_code, max(election_round) AS final_round FROM latest GROUP BY ALL),
ranked AS (SELECT latest.*, f.final_round,
                  row_number() OVER (PARTITION BY latest.district_code ORDER BY vote_share DESC, party_label) AS pos
           FROM latest JOIN f ON f.district_code = latest.district_code AND latest.election_round = f.final_round)
SELECT district_code, max(election_year) AS election_year, max(final_round) AS final_round,
       max(CASE WHEN pos = 1 THEN party_label END) AS winner,
       max(CASE WHEN pos = 1 THEN vote_share END) AS vote_share,
       max(CASE WHEN pos = 1 THEN turnout END) AS turnout,
       max(CASE WHEN pos = 1 THEN vote_share END) - coalesce(max(CASE WHEN pos = 2 THEN vote_share END), 0.0) AS margin
FROM ranked GROUP BY district_code
"""

MUNICIPAL_DISTRICT_WINNERS = f"""
WITH pr AS (SELECT * FROM ({PARTY_RESULTS}) WHERE election_type = 'Municipales'),
last AS (SELECT * FROM pr QUALIFY election_round = max(election_round) OVER (PARTITION BY election_year, district_code)),
ranked AS (SELECT *, row_number() OVER w AS pos, lead(vote_share, 1, 0.0) OVER w AS runner_up
           FROM last WINDOW w AS (PARTITION BY election_year, district_code ORDER BY vote_share DESC, party_label))
SELECT election_year, district_code, election_round AS final_round, party_label AS winner, vote_share, turnout,
       vote_share - runner_up AS margin
FROM ranked WHERE pos = 1
"""

RESULTS_PREVIEW = f"""
SELECT *, row_number() OVER (PARTITION BY election_type, election_year, election_round
                             ORDER BY district_code, last_name NULLS FIRST, first_name NULLS FIRST) AS position
FROM ({UNION_RESULTS})
"""

EXPORT_LOCALE_CSV = f"""
SELECT *, CASE WHEN registered <> 0 THEN round(votes::DECIMAL(18, 0) * 100 / registered, 2) END AS pct_registered
FROM ({UNION_RESULTS})
"""

EXPORT_INDEXED_ROUNDS = f"""
SELECT *, dense_rank() OVER (PARTITION BY election_year, election_round ORDER BY district_code || 'e') - 1 AS row_index
FROM ({UNION_RESULTS}) WHERE election_type = 'Presidentielle'
"""

DEPARTMENT_TURNOUT_RANKING = f"""
WITH {CURRENT},
d AS (SELECT election_year, election_round, code_departement, sum(inscrits)::BIGINT AS registered, sum(votants)::BIGINT AS voters,
             CASE WHEN sum(inscrits) > 0 THEN sum(votants) / sum(inscrits) ELSE 0.0 END AS turnout
      FROM current GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY election_year, election_round ORDER BY turnout DESC, code_departement) AS rank,
             row_number() OVER (PARTITION BY election_year, election_round ORDER BY turnout, code_departement DESC) AS bottom_rank
      FROM d)
SELECT *, rank <= 10 AS top_ten, bottom_rank <= 10 AS bottom_ten FROM r
"""

LAST_TWO_YEARS = f"""
WITH y AS (SELECT DISTINCT election_type, election_year FROM ({LOADED})),
r AS (SELECT *, row_number() OVER (PARTITION BY election_type ORDER BY election_year DESC) AS rn FROM y)
SELECT election_type, max(CASE WHEN rn = 2 THEN election_year END) AS older_year,
       max(CASE WHEN rn = 1 THEN election_year END) AS newer_year, count(*)::BIGINT AS years
FROM r GROUP BY election_type
"""

PARTY_SHARE_SWING = f"""
WITH r1 AS (SELECT * FROM ({PARTY_RESULTS}) WHERE election_round = 1),
held AS (SELECT DISTINCT election_type, district_code, election_year FROM r1),
prev AS (SELECT *, lag(election_year) OVER (PARTITION BY election_type, district_code ORDER BY election_year) AS previous_year FROM held)
SELECT c.election_type, c.election_year, c.district_code, c.party_label, c.vote_share AS share, p.previous_year,
       CASE WHEN p.previous_year IS NOT NULL THEN coalesce(e.vote_share, 0.0) END AS previous_share,
       c.vote_share - CASE WHEN p.previous_year IS NOT NULL THEN coalesce(e.vote_share, 0.0) END AS swing
FROM r1 c JOIN prev p USING (election_type, district_code, election_year)
LEFT JOIN r1 e ON e.election_type = c.election_type AND e.district_code = c.district_code
               AND e.election_year = p.previous_year AND e.party_label IS NOT DISTINCT FROM c.party_label
"""

CHECK_CONSTRAINTS = f"""
WITH l AS (
    SELECT election_type, election_year, election_round, district_code, last_name, first_name, party_label,
           coalesce(registered, 0) AS registered, coalesce(voters, 0) AS voters, coalesce(valid, 0) AS valid,
           coalesce(blank_null, 0) AS blank_null, coalesce(votes, 0) AS votes
    FROM ({UNION_RESULTS}))
SELECT 'null_party' AS rule, election_type, election_year, election_round, district_code, last_name, first_name
FROM l WHERE party_label IS NULL
UNION ALL
SELECT 'name_too_long', election_type, election_year, election_round, district_code, last_name, first_name
FROM l WHERE length(last_name) > 100 OR length(first_name) > 100
UNION ALL
SELECT 'negative_count', election_type, election_year, election_round, district_code, last_name, first_name
FROM l WHERE registered < 0 OR voters < 0 OR valid < 0 OR blank_null < 0 OR votes < 0
UNION ALL
SELECT 'party_conflict', NULL, NULL, NULL, NULL, last_name, first_name
FROM l GROUP BY last_name, first_name HAVING count(DISTINCT party_label) >= 2
UNION ALL
SELECT 'contest_conflict', election_type, election_year, election_round, district_code, NULL, NULL
FROM l GROUP BY election_type, election_year, election_round, district_code
HAVING count(DISTINCT registered) > 1 OR count(DISTINCT voters) > 1 OR count(DISTINCT valid) > 1
    OR count(DISTINCT blank_null) > 1
"""

DISTRICT_CORRELATIONS = f"""
WITH r AS ({CLEAN_PRESIDENTIAL}),
d AS (SELECT election_year, election_round, district_code, max(registered) AS registered, max(voters) AS voters,
             max(valid) AS valid, max(blank_null) AS blank_null
      FROM r GROUP BY ALL),
labels AS (SELECT DISTINCT party_label FROM r WHERE party_label IS NOT NULL),
pv AS (SELECT election_year, election_round, district_code, party_label, sum(votes) AS votes
       FROM r WHERE party_label IS NOT NULL GROUP BY ALL),
vals AS (
    SELECT election_year, election_round, district_code, 'registered' AS col, registered::DOUBLE AS x FROM d
    UNION ALL SELECT election_year, election_round, district_code, 'voters', voters::DOUBLE FROM d
    UNION ALL SELECT election_year, election_round, district_code, 'valid', valid::DOUBLE FROM d
    UNION ALL SELECT election_year, election_round, district_code, 'blank_null', blank_null::DOUBLE FROM d
    UNION ALL SELECT election_year, election_round, district_code, 'abstentions', (registered - voters)::DOUBLE FROM d
    UNION ALL SELECT d.election_year, d.election_round, d.district_code, l.party_label, coalesce(pv.votes, 0)::DOUBLE
              FROM d CROSS JOIN labels l
              LEFT JOIN pv ON pv.election_year = d.election_year AND pv.election_round = d.election_round
                          AND pv.district_code = d.district_code AND pv.party_label = l.party_label),
pairs AS (SELECT a.election_year, a.election_round, a.col AS column_a, b.col AS column_b, a.x AS xa, b.x AS xb
          FROM vals a JOIN vals b USING (election_year, election_round, district_code))
SELECT election_year, election_round, column_a, column_b,
       CASE WHEN var_samp(xa) > 0 AND var_samp(xb) > 0 THEN covar_samp(xa, xb) / sqrt(var_samp(xa) * var_samp(xb)) END
           AS correlation
FROM pairs GROUP BY ALL
"""

WORKBOOK_HEADER_AUDIT = r"""
WITH rows AS (SELECT DISTINCT ON (workbook, sheet_row) * FROM muni_stations),
dc AS (SELECT workbook, num_circ AS district_code FROM (
           SELECT workbook, num_circ,
                  row_number() OVER (PARTITION BY workbook ORDER BY count(*) DESC, num_circ) AS rn
           FROM rows WHERE num_circ IS NOT NULL GROUP BY workbook, num_circ)
       WHERE rn = 1),
b AS (SELECT w.*, dc.district_code FROM (
          SELECT workbook, min(annee) AS annee, min(tour) AS tour,
                 count(DISTINCT list_transform(candidates, lambda x: x.header)) > 1 AS reordered
          FROM rows GROUP BY workbook) w
      LEFT JOIN dc USING (workbook)),
names AS (SELECT DISTINCT workbook,
                 regexp_replace(regexp_replace(c.header, '^(M\. |Mme )', ''), '^\s+|\s+$', '', 'g') AS full_name
          FROM rows, UNNEST(candidates) AS t(c)),
own AS (SELECT workbook, count(*)::BIGINT AS headers,
               count(*) FILTER (WHERE upper(full_name) = lower(full_name) OR starts_with(full_name, 'Unnamed'))::BIGINT
                   AS junk
        FROM names GROUP BY workbook),
cn AS (SELECT b.annee, b.tour, b.district_code, count(DISTINCT n.full_name)::BIGINT AS contest_names
       FROM names n JOIN b USING (workbook) GROUP BY ALL)
SELECT b.workbook, b.annee, b.tour, b.district_code, coalesce(own.headers, 0)::BIGINT AS headers,
       coalesce(cn.contest_names - coalesce(own.headers, 0), 0)::BIGINT AS missing,
       coalesce(own.junk, 0)::BIGINT AS junk, b.reordered
FROM b LEFT JOIN own USING (workbook)
LEFT JOIN cn ON b.annee IS NOT DISTINCT FROM cn.annee AND b.tour IS NOT DISTINCT FROM cn.tour
            AND b.district_code IS NOT DISTINCT FROM cn.district_code
"""

RESULTS_TIMELINE = f"""
WITH days AS (SELECT DISTINCT election_year, election_round, received_at::DATE AS as_of FROM pres_stations),
state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT p.*, as_of, row_number() OVER (PARTITION BY as_of, {KEY} ORDER BY received_at DESC, source_file DESC) AS rn
        FROM days JOIN pres_stations p USING (election_year, election_round) WHERE received_at::DATE <= as_of)
    WHERE rn = 1),
whole AS (SELECT election_year, election_round, as_of, count(*) AS stations, coalesce(sum(exprimes), 0)::BIGINT AS valid
          FROM state GROUP BY ALL),
named AS (
    SELECT election_year, election_round, as_of, coalesce(a.canonical, {strip('nom')}) AS last_name, {strip('prenom')} AS first_name, voix
    FROM ({slots('state', ', as_of')}) LEFT JOIN name_aliases a ON a.variant = {strip('nom')})
SELECT election_year, election_round, as_of, last_name, first_name, any_value(stations)::BIGINT AS stations, any_value(valid) AS valid,
       coalesce(sum(voix), 0)::BIGINT AS votes,
       CASE WHEN any_value(valid) > 0 THEN coalesce(sum(voix), 0)::DOUBLE / any_value(valid) ELSE 0.0 END AS share
FROM named JOIN whole USING (election_year, election_round, as_of) GROUP BY ALL
"""

SUGGEST_NAME_ALIASES = f"""
WITH p AS (SELECT *, row_number() OVER () AS row_id FROM pres_stations),
m AS (SELECT candidates, row_number() OVER () AS row_id FROM muni_stations),
cleaned AS ({(SQL_DIR / "clean_candidate_headers.sql").read_text()}),
cells AS (SELECT row_id, c.header AS header FROM m, UNNEST(candidates) AS t(c)),
named AS (
    SELECT DISTINCT 'p' AS kind, row_id, {strip('nom')} AS last_name, {strip('prenom')} AS first_name FROM ({slots('p', ', row_id')})
    UNION ALL SELECT DISTINCT 'm', row_id, last_name, first_name FROM cells JOIN cleaned USING (header)),
c AS (
    SELECT first_name, last_name, count(*) AS n, lower(strip_accents(last_name)) AS folded, coalesce(any_value(canonical), last_name) AS canonical
    FROM named LEFT JOIN name_aliases ON variant = last_name WHERE last_name != '' AND first_name != '' GROUP BY first_name, last_name)
SELECT a.first_name, a.last_name AS name_a, b.last_name AS name_b, CASE WHEN a.folded = b.folded THEN 'accent' ELSE 'letter' END AS reason,
       a.n AS rows_a, b.n AS rows_b, a.canonical = b.canonical AS known
FROM c a JOIN c b ON a.first_name = b.first_name AND a.last_name < b.last_name AND levenshtein(a.folded, b.folded) <= 1
"""

ASSEMBLED = {
    "results_timeline": RESULTS_TIMELINE,
    "suggest_name_aliases": SUGGEST_NAME_ALIASES,
    "presidential_candidate_rows": PRESIDENTIAL_CANDIDATE_ROWS,
    "check_station_balances": CHECK_STATION_BALANCES,
    "check_station_percentages": CHECK_STATION_PERCENTAGES,
    "station_turnout_outliers": STATION_TURNOUT_OUTLIERS,
    "station_revisions": STATION_REVISIONS,
    "recode_presidential_party": RECODE_PRESIDENTIAL_PARTY,
    "candidate_totals": CANDIDATE_TOTALS,
    "bellwether_stations": BELLWETHER_STATIONS,
    "results_on_current_districts": RESULTS_ON_CURRENT_DISTRICTS,
    "clean_presidential": CLEAN_PRESIDENTIAL,
    "national_district_results": NATIONAL_DISTRICT_RESULTS,
    "department_party_totals": DEPARTMENT_PARTY_TOTALS,
    "clean_municipal": CLEAN_MUNICIPAL,
    "lookup_municipal_party": LOOKUP_MUNICIPAL_PARTY,
    "harmonize_last_names": HARMONIZE_LAST_NAMES,
    "union_results": UNION_RESULTS,
    "contest_statistics": CONTEST_STATISTICS,
    "turnout_change": TURNOUT_CHANGE,
    "candidate_party_history": CANDIDATE_PARTY_HISTORY,
    "resolve_candidate_ids": RESOLVE_CANDIDATE_IDS,
    "unresolved_votes": UNRESOLVED_VOTES,
    "election_facts": ELECTION_FACTS,
    "election_facts_full": ELECTION_FACTS_FULL,
    "split_by_round": SPLIT_BY_ROUND,
    "party_results": PARTY_RESULTS,
    "final_round": FINAL_ROUND,
    "district_winners": DISTRICT_WINNERS,
    "municipal_district_winners": MUNICIPAL_DISTRICT_WINNERS,
    "results_preview": RESULTS_PREVIEW,
    "export_locale_csv": EXPORT_LOCALE_CSV,
    "export_indexed_rounds": EXPORT_INDEXED_ROUNDS,
    "department_turnout_ranking": DEPARTMENT_TURNOUT_RANKING,
    "last_two_years": LAST_TWO_YEARS,
    "party_share_swing": PARTY_SHARE_SWING,
    "check_constraints": CHECK_CONSTRAINTS,
    "district_correlations": DISTRICT_CORRELATIONS,
    "workbook_header_audit": WORKBOOK_HEADER_AUDIT,
}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, from the ``sql`` folder and the assembled constants."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(ASSEMBLED)
    return out

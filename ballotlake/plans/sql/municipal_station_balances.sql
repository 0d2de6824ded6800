-- Distinct municipal station rows breaking a ballot identity, with the five flags and the vote gap.
WITH r AS (
    SELECT *, coalesce(nb_bl_nul, coalesce(nb_blanc, 0) + coalesce(nb_nul, 0)) AS blank_null,
           list_sum(list_transform(candidates, lambda x: coalesce(x.votes, 0))) AS votes_sum,
           len(list_filter(candidates, lambda x: x.votes IS NULL)) AS null_votes
    FROM (SELECT DISTINCT ON (workbook, sheet_row) * FROM muni_stations)
), f AS (
    SELECT workbook, sheet_row,
           coalesce(nb_votant = nb_exprim + blank_null, false) AS voters_ok,
           coalesce(coalesce(votes_sum, 0) = nb_exprim, false) AS votes_ok,
           coalesce(null_votes, 0) = 0 AS complete_ok,
           num_circ IS NOT NULL AS district_ok,
           (nb_bl_nul IS NOT NULL) <> (nb_blanc IS NOT NULL AND nb_nul IS NOT NULL) AS split_ok,
           (coalesce(votes_sum, 0) - nb_exprim)::BIGINT AS votes_gap
    FROM r
)
SELECT * FROM f WHERE NOT (voters_ok AND votes_ok AND complete_ok AND district_ok AND split_ok)

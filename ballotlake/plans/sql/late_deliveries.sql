-- Each delivered file with its delay after the first delivery of its round.
WITH files AS (
    SELECT source_file, min(election_year) AS election_year, min(election_round) AS election_round,
           count(*)::BIGINT AS rows, min(received_at) AS first_received
    FROM pres_stations GROUP BY source_file
), rounds AS (
    SELECT election_year, election_round, min(first_received) AS round_first FROM files GROUP BY ALL
)
SELECT f.source_file, f.election_year, f.election_round, f.rows, f.first_received,
       (epoch_us(f.first_received) - epoch_us(r.round_first)) / 3600000000.0 AS delay_hours,
       (epoch_us(f.first_received) - epoch_us(r.round_first)) / 3600000000.0 > 24 AS late,
       ends_with(f.source_file, '_rectif.csv') AS correction
FROM files f JOIN rounds r USING (election_year, election_round)

"""Reference SQL (DuckDB dialect) stating what the analyses return.

Each constant is one result table written as plain SQL over the input tables,
registered as views under their own names.  The test suite runs both the Spark
job and this SQL on the same tables and compares the results, so the SQL is a
second, independent statement of every rule: missing keys matching in joins,
first rows in delivery order, lenient number parsing and so on.
"""

from __future__ import annotations

# ----------------------------------------------------------------- shared pieces

# Delivery order of catalogue rows.
_SERIES_ORDERED = "series_o AS (SELECT *, row_number() OVER () AS rn FROM series)"

# First catalogue row of every series id.
_FIRST_SERIES = """first_series AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rn) AS k FROM series_o) WHERE k = 1)"""

_SEASON_SCOPE = """scope AS (
  SELECT s.id AS series_id, s.eventId AS event_id, s.team1.id AS team1_id, s.team1.name AS team1_name,
         s.team2.id AS team2_id, s.team2.name AS team2_name
  FROM series s
  JOIN (SELECT DISTINCT t.id, t.name FROM tournaments t JOIN regions r ON t.regionId = r.regionId
        WHERE r.regionName = 'North America' AND coalesce(NOT contains(t.name, '2021'), true)) e
    ON s.eventId = e.id)"""

_ROSTER = """scope_ids AS (SELECT DISTINCT series_id FROM scope),
docs AS (SELECT * FROM series_docs WHERE id IN (SELECT series_id FROM scope_ids)),
sides AS (SELECT id AS series_id, 1 AS team_number, team1Id AS team_id FROM docs
          UNION ALL SELECT id, 2, team2Id FROM docs),
entries AS (SELECT DISTINCT series_id, ps.teamNumber AS team_number, ps.playerId AS player_id
            FROM (SELECT id AS series_id, unnest(playerStats) AS ps FROM docs)),
roster AS (SELECT e.series_id, e.player_id, s.team_id FROM entries e JOIN sides s
           ON e.series_id IS NOT DISTINCT FROM s.series_id AND e.team_number IS NOT DISTINCT FROM s.team_number),
bridge AS (SELECT series_id, m.id AS match_id FROM (SELECT id AS series_id, unnest(matches) AS m FROM docs))"""


def _cell(c: str) -> str:
    """Trimmed cell; empty text and NA are missing."""
    return f"(CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END)"


def _int(c: str) -> str:
    """Lenient integer of a cleaned cell: fractional part truncated, anything else missing."""
    return f"TRY_CAST(trunc(TRY_CAST({_cell(c)} AS DECIMAL(38,9))) AS BIGINT)"


def _bad(c: str) -> str:
    return f"({_cell(c)} IS NOT NULL AND {_int(c)} IS NULL)"


_PARENT = "string_split(file_path, '/')[-2]"
_FILE = "string_split(file_path, '/')[-1]"

_CSV_FACTS = f"""klines AS (
  SELECT * FROM kill_rows
  WHERE contains({_FILE}, 'kill.csv') AND {_PARENT} IN (SELECT CAST(series_id AS VARCHAR) FROM scope_ids)),
elines AS (
  SELECT * FROM econ_rows
  WHERE contains({_FILE}, 'econ.csv') AND {_PARENT} IN (SELECT CAST(series_id AS VARCHAR) FROM scope_ids)),
kills AS (
  SELECT {_int('matchId')} AS match_id, {_int('roundId')} AS round_id,
         CAST({_int('roundNumber')} AS INTEGER) AS round_number, {_int('killId')} AS kill_id,
         {_int('killerId')} AS killer_id, {_int('victimId')} AS victim_id, lower({_cell('weapon')}) AS killer_weapon,
         {_int('killerTeamId')} AS killer_team_id, {_int('victimTeamId')} AS victim_team_id,
         {_PARENT} AS source_dir
  FROM klines WHERE {_int('killId')} IS NOT NULL AND {_cell('damageType')} = 'weapon'),
buys AS (SELECT {_int('roundId')} AS round_id, {_int('playerId')} AS player_id, lower({_cell('weapon')}) AS weapon
         FROM elines),
facts_src AS (
  SELECT k.match_id, k.round_id, k.round_number, k.kill_id, k.killer_id, k.victim_id, k.killer_weapon,
         k.killer_team_id, k.victim_team_id, b.weapon AS victim_weapon, br.series_id,
         pk.ign AS killer_ign, pv.ign AS victim_ign, tk.name AS killer_team_name, tv.name AS victim_team_name,
         wk.weaponCategory AS killer_weapon_category, wv.weaponCategory AS victim_weapon_category, k.source_dir
  FROM kills k
  LEFT JOIN buys b ON k.round_id IS NOT DISTINCT FROM b.round_id AND k.victim_id IS NOT DISTINCT FROM b.player_id
  LEFT JOIN bridge br ON k.match_id IS NOT DISTINCT FROM br.match_id
  LEFT JOIN players pk ON k.killer_id = pk.id
  LEFT JOIN players pv ON k.victim_id = pv.id
  LEFT JOIN teams tk ON k.killer_team_id = tk.id
  LEFT JOIN teams tv ON k.victim_team_id = tv.id
  LEFT JOIN weapons wk ON k.killer_weapon = wk.weaponName
  LEFT JOIN weapons wv ON b.weapon = wv.weaponName),
facts AS (SELECT * EXCLUDE (source_dir) FROM facts_src)"""

_SEASON_FACTS = f"WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_CSV_FACTS}"

_RIFLE = "('phantom', 'vandal')"

_DUEL_RATES = f"""duels AS (SELECT * FROM facts WHERE killer_weapon IN {_RIFLE} AND victim_weapon IN {_RIFLE}),
parties AS (SELECT killer_id AS player_id, killer_ign AS ign, 1 AS won FROM duels
            UNION ALL SELECT victim_id, victim_ign, 0 FROM duels),
rates AS (SELECT player_id, ign, CAST(sum(won) AS BIGINT) AS n, count(*) AS total,
                 CAST(sum(won) AS DOUBLE) / count(*) AS prop
          FROM parties GROUP BY player_id, ign HAVING sum(won) > 0)"""

_LAST_TEAM = """latest AS (
  SELECT player_id, team_id FROM (
    SELECT player_id, team_id, row_number() OVER (
      PARTITION BY player_id ORDER BY series_id DESC, team_id ASC NULLS LAST) AS k FROM roster) WHERE k = 1),
last_team AS (SELECT l.player_id, l.team_id, p.ign, t.name AS last_team FROM latest l
              LEFT JOIN players p ON l.player_id = p.id LEFT JOIN teams t ON l.team_id = t.id)"""

# ----------------------------------------------------------------- catalogue

SEASON_SCOPE_SQL = f"WITH {_SEASON_SCOPE} SELECT * FROM scope"

MAIN_EVENT_CATALOGUE_SQL = f"""WITH {_SERIES_ORDERED}, {_FIRST_SERIES}
SELECT s.id, s.eventId AS event_id, e.region_id, s.eventName AS event_name, s.team1.name AS team1_name,
       s.team2.name AS team2_name, s.startDate AS start_date
FROM first_series s
JOIN (SELECT DISTINCT id AS event_id, regionId AS region_id FROM tournaments
      WHERE childLabel IS NOT NULL AND coalesce(NOT contains(shortName, 'Open'), false)) e
  ON s.eventId = e.event_id"""

_REGIONAL = f"""{_SERIES_ORDERED}, {_FIRST_SERIES},
regional AS (
  SELECT s.id AS series_id, s.eventId AS event_id, e.event_name, e.region_name, s.startDate AS start_date,
         s.team1.name AS team1_name, s.team2.name AS team2_name
  FROM first_series s
  JOIN (SELECT DISTINCT t.id AS event_id, r.regionName AS region_name, t.name AS event_name
        FROM tournaments t JOIN regions r ON t.regionId = r.regionId) e ON s.eventId = e.event_id)"""

REGIONAL_CATALOGUE_SQL = f"WITH {_REGIONAL} SELECT * FROM regional"

CATALOGUE_OUTSIDE_REGIONS_SQL = f"""WITH {_REGIONAL}
SELECT * FROM regional WHERE region_name NOT IN ('Europe', 'North America', 'International')"""

SERIES_PER_REGION_SQL = f"WITH {_REGIONAL} SELECT region_name, count(*) AS n FROM regional GROUP BY region_name"

DUPLICATE_SERIES_IDS_SQL = """SELECT id, sum(c) AS rows, count(*) AS versions FROM (
  SELECT id, eventId, eventName, startDate, team1, team2, count(*) AS c FROM series
  GROUP BY ALL) GROUP BY id HAVING sum(c) >= 2"""

CATALOGUE_UPSERT_SQL = f"""WITH {_SERIES_ORDERED}
SELECT id, eventId AS event_id, eventName AS event_name, startDate AS start_date, team1.id AS team1_id,
       team1.name AS team1_name, team2.id AS team2_id, team2.name AS team2_name
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rn DESC) AS k FROM series_o) WHERE k = 1"""

TEAM_PAIR_MEETINGS_SQL = f"""WITH {_SERIES_ORDERED}, {_FIRST_SERIES}
SELECT least(team1.id, team2.id) AS team_a, greatest(team1.id, team2.id) AS team_b, count(DISTINCT id) AS series
FROM first_series WHERE team1.id IS NOT NULL AND team2.id IS NOT NULL AND team1.id <> team2.id
GROUP BY ALL"""

CATALOGUE_DOCUMENT_TEAM_CONFLICTS_SQL = f"""WITH {_SERIES_ORDERED}, {_FIRST_SERIES}
SELECT s.id, s.team1.id AS catalogue_team1_id, s.team2.id AS catalogue_team2_id,
       d.team1Id AS doc_team1_id, d.team2Id AS doc_team2_id
FROM first_series s JOIN series_docs d ON s.id = d.id
WHERE NOT ((s.team1.id IS NOT DISTINCT FROM d.team1Id AND s.team2.id IS NOT DISTINCT FROM d.team2Id)
        OR (s.team1.id IS NOT DISTINCT FROM d.team2Id AND s.team2.id IS NOT DISTINCT FROM d.team1Id))"""

# ----------------------------------------------------------------- series documents

SERIES_TEAMS_SQL = """SELECT id AS series_id, 1 AS team_number, team1Id AS team_id FROM series_docs
UNION ALL SELECT id, 2, team2Id FROM series_docs"""

SERIES_TEAMS_WIDE_SQL = "SELECT id AS series_id, team1Id AS team_1_id, team2Id AS team_2_id FROM series_docs"

SERIES_ROSTER_SQL = f"WITH {_SEASON_SCOPE},\n{_ROSTER}\nSELECT * FROM roster"

SERIES_MATCHES_SQL = f"WITH {_SEASON_SCOPE},\n{_ROSTER}\nSELECT * FROM bridge"

LAST_TEAM_SQL = f"WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_LAST_TEAM}\nSELECT * FROM last_team"

PLAYER_SERIES_COUNTS_SQL = f"""WITH {_SEASON_SCOPE},\n{_ROSTER}
SELECT player_id, count(DISTINCT series_id) AS series, count(DISTINCT team_id) AS teams FROM roster GROUP BY player_id"""

PLAYERS_ON_BOTH_SIDES_SQL = """SELECT series_id, player_id FROM (
  SELECT id AS series_id, ps.playerId AS player_id, ps.teamNumber AS team_number
  FROM (SELECT id, unnest(playerStats) AS ps FROM series_docs))
WHERE player_id IS NOT NULL GROUP BY series_id, player_id
HAVING bool_or(team_number = 1) AND bool_or(team_number = 2)"""

LATEST_TEAM_ROSTERS_SQL = """WITH sides AS (
  SELECT DISTINCT * FROM (SELECT id AS series_id, 1 AS team_number, team1Id AS team_id FROM series_docs
                          UNION ALL SELECT id, 2, team2Id FROM series_docs) WHERE team_id IS NOT NULL),
entries AS (SELECT id AS series_id, ps.teamNumber AS team_number, ps.playerId AS player_id
            FROM (SELECT id, unnest(playerStats) AS ps FROM series_docs)),
latest AS (SELECT team_id, max(series_id) AS series_id FROM sides GROUP BY team_id)
SELECT DISTINCT s.team_id, s.series_id, e.player_id
FROM sides s JOIN latest l ON s.team_id = l.team_id AND s.series_id = l.series_id
JOIN entries e ON e.series_id = s.series_id AND e.team_number = s.team_number
WHERE e.player_id IS NOT NULL"""

ORPHAN_MATCHES_SQL = """WITH listed AS (SELECT DISTINCT m.id AS match_id FROM (SELECT unnest(matches) AS m FROM series_docs)
                WHERE m.id IS NOT NULL),
documented AS (SELECT DISTINCT id AS match_id FROM match_docs)
SELECT match_id, 'no_document' AS problem FROM listed WHERE match_id NOT IN (SELECT match_id FROM documented)
UNION ALL
SELECT match_id, 'no_series' FROM documented WHERE match_id NOT IN (SELECT match_id FROM listed)"""

# ----------------------------------------------------------------- kill facts and duels

CSV_KILL_FACTS_SQL = f"{_SEASON_FACTS}\nSELECT * FROM facts"

DUEL_WIN_RATES_SQL = f"{_SEASON_FACTS},\n{_DUEL_RATES}\nSELECT * FROM rates"

DUEL_LEADERBOARD_SQL = f"""{_SEASON_FACTS},\n{_DUEL_RATES},\n{_LAST_TEAM},
ranked AS (
  SELECT row_number() OVER (ORDER BY r.prop DESC, r.n DESC, r.player_id ASC NULLS LAST, r.ign ASC NULLS LAST) AS rank,
         r.ign, l.last_team, r.n, r.total, r.prop
  FROM rates r JOIN last_team l ON r.player_id IS NOT DISTINCT FROM l.player_id
  WHERE r.total >= 200)
SELECT * FROM ranked WHERE rank <= 20"""

RIFLE_DUEL_WIN_RATES_SQL = f"""{_SEASON_FACTS},
duels AS (SELECT * FROM facts WHERE killer_weapon_category = 'rifle' AND victim_weapon_category = 'rifle'),
parties AS (SELECT killer_id AS player_id, killer_ign AS ign, 1 AS won FROM duels
            UNION ALL SELECT victim_id, victim_ign, 0 FROM duels)
SELECT player_id, ign, CAST(sum(won) AS BIGINT) AS n, count(*) AS total, CAST(sum(won) AS DOUBLE) / count(*) AS prop
FROM parties GROUP BY player_id, ign HAVING sum(won) > 0"""

TEAM_DUEL_WIN_RATES_SQL = f"""{_SEASON_FACTS},
duels AS (SELECT * FROM facts WHERE killer_weapon IN {_RIFLE} AND victim_weapon IN {_RIFLE}),
parties AS (SELECT killer_team_id AS team_id, killer_team_name AS team_name, 1 AS won FROM duels
            UNION ALL SELECT victim_team_id, victim_team_name, 0 FROM duels)
SELECT team_id, team_name, CAST(sum(won) AS BIGINT) AS n, count(*) AS total,
       CAST(sum(won) AS DOUBLE) / count(*) AS prop
FROM parties GROUP BY team_id, team_name HAVING sum(won) > 0"""

HEAD_TO_HEAD_DUELS_SQL = f"""{_SEASON_FACTS},
duels AS (SELECT * FROM facts WHERE killer_weapon IN {_RIFLE} AND victim_weapon IN {_RIFLE}
          AND killer_id IS NOT NULL AND victim_id IS NOT NULL AND killer_id <> victim_id)
SELECT least(killer_id, victim_id) AS player_a, greatest(killer_id, victim_id) AS player_b,
       count(*) FILTER (WHERE killer_id < victim_id) AS a_wins,
       count(*) FILTER (WHERE killer_id > victim_id) AS b_wins, count(*) AS total
FROM duels GROUP BY ALL"""

WEAPON_MATCHUP_RATES_SQL = f"""{_SEASON_FACTS},
sided AS (SELECT killer_weapon AS weapon, victim_weapon AS opponent_weapon, 1 AS w, 0 AS l FROM facts
          WHERE killer_weapon IS NOT NULL AND victim_weapon IS NOT NULL
          UNION ALL
          SELECT victim_weapon, killer_weapon, 0, 1 FROM facts
          WHERE killer_weapon IS NOT NULL AND victim_weapon IS NOT NULL)
SELECT weapon, opponent_weapon, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses,
       count(*) AS total, CAST(sum(w) AS DOUBLE) / count(*) AS prop
FROM sided GROUP BY weapon, opponent_weapon"""

KILLS_ABOVE_EXPECTED_SQL = f"""{_SEASON_FACTS},
armed AS (SELECT * FROM facts WHERE killer_weapon IS NOT NULL AND victim_weapon IS NOT NULL),
sided AS (SELECT killer_id AS player_id, killer_weapon AS weapon, victim_weapon AS opponent_weapon, 1 AS won FROM armed
          UNION ALL SELECT victim_id, victim_weapon, killer_weapon, 0 FROM armed),
rates AS (SELECT weapon, opponent_weapon, CAST(sum(won) AS DOUBLE) / count(*) AS prop FROM sided GROUP BY ALL),
per AS (SELECT s.player_id, count(*) AS duels, CAST(sum(s.won) AS BIGINT) AS wins, sum(r.prop) AS expected_wins
        FROM sided s JOIN rates r ON s.weapon = r.weapon AND s.opponent_weapon = r.opponent_weapon
        GROUP BY s.player_id)
SELECT per.player_id, p.ign, duels, wins, expected_wins, wins - expected_wins AS kills_above_expected
FROM per LEFT JOIN players p ON per.player_id = p.id"""

PLAYER_WEAPON_USAGE_SQL = f"""{_SEASON_FACTS},
c AS (SELECT killer_id, killer_weapon, count(*) AS n FROM facts GROUP BY killer_id, killer_weapon)
SELECT killer_id, killer_weapon, n, sum(n) OVER (PARTITION BY killer_id) AS total,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY killer_id) AS prop FROM c"""

WEAPON_KILL_COUNTS_SQL = f"""{_SEASON_FACTS}
SELECT killer_weapon, count(*) AS n, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM facts) AS prop
FROM facts GROUP BY killer_weapon"""

# ----------------------------------------------------------------- nested feed

_NESTED_FACTS = """mdocs AS (SELECT * FROM match_docs WHERE id IN (SELECT match_id FROM bridge)),
ev AS (SELECT match_id, e.* FROM (SELECT id AS match_id, unnest(events) AS e FROM mdocs)),
ec AS (SELECT match_id, e.* FROM (SELECT id AS match_id, unnest(economies) AS e FROM mdocs)),
nk AS (SELECT match_id, roundId AS round_id, roundNumber AS round_number, killId AS kill_id, playerId AS killer_id,
              referencePlayerId AS victim_id, weaponId AS killer_weapon_id
       FROM ev WHERE killId IS NOT NULL AND damageType = 'weapon'),
nested AS (
  SELECT k.match_id, k.round_id, k.round_number, k.kill_id, k.killer_id, k.victim_id, k.killer_weapon_id,
         b.weaponId AS victim_weapon_id, br.series_id, rk.team_id AS killer_team_id, rv.team_id AS victim_team_id,
         pk.ign AS killer_ign, pv.ign AS victim_ign, tk.name AS killer_team_name, tv.name AS victim_team_name,
         wk.weaponName AS killer_weapon, wk.weaponCategory AS killer_weapon_category,
         wv.weaponName AS victim_weapon, wv.weaponCategory AS victim_weapon_category
  FROM nk k
  LEFT JOIN ec b ON k.match_id IS NOT DISTINCT FROM b.match_id AND k.round_id IS NOT DISTINCT FROM b.roundId
                AND k.victim_id IS NOT DISTINCT FROM b.playerId
  LEFT JOIN bridge br ON k.match_id IS NOT DISTINCT FROM br.match_id
  LEFT JOIN roster rk ON br.series_id IS NOT DISTINCT FROM rk.series_id AND k.killer_id IS NOT DISTINCT FROM rk.player_id
  LEFT JOIN roster rv ON br.series_id IS NOT DISTINCT FROM rv.series_id AND k.victim_id IS NOT DISTINCT FROM rv.player_id
  LEFT JOIN players pk ON k.killer_id = pk.id
  LEFT JOIN players pv ON k.victim_id = pv.id
  LEFT JOIN teams tk ON rk.team_id = tk.id
  LEFT JOIN teams tv ON rv.team_id = tv.id
  LEFT JOIN weapons wk ON k.killer_weapon_id = wk.weaponId
  LEFT JOIN weapons wv ON b.weaponId = wv.weaponId)"""

NESTED_KILL_FACTS_SQL = f"WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_NESTED_FACTS}\nSELECT * FROM nested"

NESTED_DUEL_WIN_RATES_SQL = f"""WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_NESTED_FACTS},
duels AS (SELECT * FROM nested WHERE killer_weapon IN {_RIFLE} AND victim_weapon IN {_RIFLE}),
parties AS (SELECT killer_id AS player_id, killer_ign AS ign, 1 AS won FROM duels
            UNION ALL SELECT victim_id, victim_ign, 0 FROM duels)
SELECT player_id, ign, CAST(sum(won) AS BIGINT) AS n, count(*) AS total, CAST(sum(won) AS DOUBLE) / count(*) AS prop
FROM parties GROUP BY player_id, ign HAVING sum(won) > 0"""

RECONCILE_ROUNDS_SQL = f"""{_SEASON_FACTS},\n{_NESTED_FACTS},
a AS (SELECT DISTINCT match_id, round_id FROM facts),
b AS (SELECT DISTINCT match_id, round_id FROM nested)
SELECT match_id, round_id, 'csv' AS only_in FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.match_id IS NOT DISTINCT FROM b.match_id
                  AND a.round_id IS NOT DISTINCT FROM b.round_id)
UNION ALL
SELECT match_id, round_id, 'nested' FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.match_id IS NOT DISTINCT FROM b.match_id
                  AND a.round_id IS NOT DISTINCT FROM b.round_id)"""

_ALL_EVENTS = "all_ev AS (SELECT match_id, e.* FROM (SELECT id AS match_id, unnest(events) AS e FROM match_docs))"
_ALL_ECON = "all_ec AS (SELECT match_id, e.* FROM (SELECT id AS match_id, unnest(economies) AS e FROM match_docs))"
_ALL_LOC = "all_loc AS (SELECT match_id, e.* FROM (SELECT id AS match_id, unnest(locations) AS e FROM match_docs))"

ENRICHED_EVENTS_SQL = f"""WITH {_ALL_EVENTS}, {_ALL_ECON}, {_ALL_LOC}
SELECT a.match_id, a.roundId AS round_id, a.roundNumber AS round_number, a.roundTimeMillis AS round_time_millis,
       a.playerId AS player_id, a.referencePlayerId AS reference_player_id, a.killId AS kill_id, a.bombId AS bomb_id,
       a.eventType AS event_type, a.weaponId AS weapon_id, a.ability, c.agentId AS agent_id, c.score,
       c.weaponId AS economy_weapon_id, c.armorId AS armor_id, c.loadoutValue AS loadout_value,
       l.locationX AS location_x, l.locationY AS location_y, l.viewRadians AS view_radians
FROM all_ev a
LEFT JOIN all_ec c ON a.match_id IS NOT DISTINCT FROM c.match_id AND a.roundId IS NOT DISTINCT FROM c.roundId
     AND a.roundNumber IS NOT DISTINCT FROM c.roundNumber AND a.playerId IS NOT DISTINCT FROM c.playerId
LEFT JOIN all_loc l ON a.match_id IS NOT DISTINCT FROM l.match_id AND a.roundNumber IS NOT DISTINCT FROM l.roundNumber
     AND a.roundTimeMillis IS NOT DISTINCT FROM l.roundTimeMillis AND a.playerId IS NOT DISTINCT FROM l.playerId"""

WEAPON_MISMATCH_SQL = f"""WITH enriched AS ({ENRICHED_EVENTS_SQL})
SELECT event_type, count(*) AS n FROM enriched WHERE weapon_id <> economy_weapon_id GROUP BY event_type"""

MATCH_EVENTS_TABLE_SQL = f"""WITH {_ALL_EVENTS}
SELECT match_id, roundId AS round_id, roundNumber AS round_number, roundTimeMillis AS round_time_millis,
       playerId AS player_id, referencePlayerId AS reference_player_id, killId AS kill_id, bombId AS bomb_id,
       eventType AS event_type, damageType AS damage_type, weaponId AS weapon_id, ability, impact,
       attackingWinProbabilityBefore AS attacking_win_probability_before,
       attackingWinProbabilityAfter AS attacking_win_probability_after
FROM all_ev"""

AGENT_USAGE_SQL = f"""WITH {_ALL_ECON}
SELECT agentId AS agent_id, count(*) AS player_rounds, count(DISTINCT playerId) AS players,
       count(DISTINCT match_id) AS matches FROM all_ec GROUP BY agentId"""

WEAPON_BUY_SHARES_SQL = f"""WITH {_ALL_ECON}
SELECT c.weapon_id, w.weaponName AS weapon, c.n, CAST(c.n AS DOUBLE) / (SELECT count(*) FROM all_ec) AS prop
FROM (SELECT weaponId AS weapon_id, count(*) AS n FROM all_ec GROUP BY weaponId) c
LEFT JOIN weapons w ON c.weapon_id = w.weaponId"""

LOCATION_GRID_COUNTS_SQL = f"""WITH {_ALL_LOC}
SELECT CAST(floor(locationX / 500) AS BIGINT) AS cell_x, CAST(floor(locationY / 500) AS BIGINT) AS cell_y,
       count(*) AS n, count(DISTINCT playerId) AS players
FROM all_loc WHERE locationX IS NOT NULL AND locationY IS NOT NULL GROUP BY ALL"""

PLAYER_MATCH_BOX_SCORES_SQL = f"""WITH {_ALL_EVENTS}, d AS (SELECT DISTINCT * FROM all_ev),
parts AS (SELECT match_id, playerId AS player_id, CASE WHEN eventType = 'kill' THEN 1 ELSE 0 END AS k, 0 AS dd,
                 CASE WHEN eventType = 'plant' THEN 1 ELSE 0 END AS p, CASE WHEN eventType = 'defuse' THEN 1 ELSE 0 END AS f
          FROM d
          UNION ALL
          SELECT match_id, referencePlayerId, 0, CASE WHEN eventType = 'kill' THEN 1 ELSE 0 END, 0, 0 FROM d)
SELECT match_id, player_id, CAST(sum(k) AS BIGINT) AS kills, CAST(sum(dd) AS BIGINT) AS deaths,
       CAST(sum(p) AS BIGINT) AS plants, CAST(sum(f) AS BIGINT) AS defuses
FROM parts WHERE player_id IS NOT NULL GROUP BY match_id, player_id"""

TRADE_KILLS_SQL = f"""WITH {_ALL_EVENTS},
k AS (SELECT DISTINCT match_id AS m, roundId AS r, roundTimeMillis AS t, playerId AS killer, referencePlayerId AS victim
      FROM all_ev WHERE eventType = 'kill' AND match_id IS NOT NULL AND roundId IS NOT NULL AND roundTimeMillis IS NOT NULL
        AND playerId <> referencePlayerId),
pairs AS (SELECT a.m, a.r, a.t AS died_at, a.killer, a.victim, b.t AS avenged_at, b.killer AS avenger
          FROM k a JOIN k b ON a.m = b.m AND a.r = b.r AND b.victim = a.killer AND b.t > a.t AND b.t <= a.t + 5000),
died AS (SELECT victim AS player_id, count(*) AS n FROM k GROUP BY 1),
avenged AS (SELECT victim AS player_id, count(*) AS n FROM (SELECT DISTINCT m, r, died_at, killer, victim FROM pairs) GROUP BY 1),
avengers AS (SELECT avenger AS player_id, count(*) AS n FROM (SELECT DISTINCT m, r, avenged_at, avenger, killer FROM pairs) GROUP BY 1)
SELECT p.player_id, coalesce(d.n, 0) AS deaths, coalesce(a.n, 0) AS traded_deaths, coalesce(g.n, 0) AS trade_kills,
       coalesce(a.n, 0) / d.n AS traded_share
FROM (SELECT killer AS player_id FROM k UNION SELECT victim FROM k) p LEFT JOIN died d USING (player_id)
LEFT JOIN avenged a USING (player_id) LEFT JOIN avengers g USING (player_id)"""

PLAYERS_REMAINING_SQL = f"""WITH {_ALL_EVENTS},
stats AS (SELECT DISTINCT m.id AS match_id, p.playerId AS player, p.teamNumber AS side
          FROM (SELECT unnest(matches) AS m, playerStats FROM series_docs) s, unnest(s.playerStats) AS u(p)),
bought AS (SELECT DISTINCT id AS match_id, e.playerId AS player FROM match_docs, unnest(economies) AS u(e)),
sides AS (SELECT * FROM stats JOIN bought USING (match_id, player) WHERE side IN (1, 2)),
numbered AS (SELECT row_number() OVER () AS row_id, * FROM all_ev),
alive AS (SELECT n.row_id, s.side, count(*) AS members, count(*) FILTER (WHERE NOT EXISTS (
            SELECT 1 FROM all_ev k WHERE k.eventType = 'kill' AND k.match_id = n.match_id AND k.roundId = n.roundId
              AND k.referencePlayerId = s.player AND k.roundTimeMillis < n.roundTimeMillis)) AS n
          FROM numbered n JOIN sides s ON s.match_id = n.match_id
          WHERE n.roundId IS NOT NULL AND n.roundTimeMillis IS NOT NULL GROUP BY 1, 2)
SELECT n.match_id, n.roundId AS round_id, n.roundNumber AS round_number, n.roundTimeMillis AS round_time_millis,
       n.eventType AS event_type, n.playerId AS player_id, n.referencePlayerId AS reference_player_id, n.killId AS kill_id,
       n.bombId AS bomb_id, a.n AS team1_remaining, b.n AS team2_remaining, a.n - b.n AS differential
FROM numbered n LEFT JOIN alive a ON a.row_id = n.row_id AND a.side = 1 LEFT JOIN alive b ON b.row_id = n.row_id AND b.side = 2"""

PLAYER_TEAM_HISTORY_SQL = """WITH entries AS (
  SELECT id AS series_id, p.playerId AS player_id, CASE p.teamNumber WHEN 1 THEN team1Id WHEN 2 THEN team2Id END AS team_id
  FROM series_docs, unnest(playerStats) AS u(p)),
played AS (SELECT player_id, series_id, min(team_id) AS team_id FROM entries
           WHERE player_id IS NOT NULL AND series_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2),
runs AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY series_id)
                 - row_number() OVER (PARTITION BY player_id, team_id ORDER BY series_id) AS run FROM played),
stays AS (SELECT player_id, team_id, run, min(series_id) AS first_series_id, max(series_id) AS last_series_id,
                 count(*) AS series FROM runs GROUP BY 1, 2, 3)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY first_series_id) AS INTEGER) AS stay, team_id,
       first_series_id, last_series_id, series FROM stays"""

OPENING_DUELS_SQL = f"""WITH {_ALL_EVENTS},
k AS (SELECT DISTINCT match_id, roundId, roundTimeMillis, killId, playerId, referencePlayerId FROM all_ev
      WHERE killId IS NOT NULL AND damageType = 'weapon' AND roundTimeMillis IS NOT NULL),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id, roundId
                     ORDER BY roundTimeMillis, killId, playerId NULLS FIRST, referencePlayerId NULLS FIRST) AS r FROM k)
      WHERE r = 1),
parts AS (SELECT playerId AS player_id, 1 AS k, 0 AS d FROM o UNION ALL SELECT referencePlayerId, 0, 1 FROM o)
SELECT player_id, CAST(sum(k) AS BIGINT) AS opening_kills, CAST(sum(d) AS BIGINT) AS opening_deaths,
       CAST(sum(k) AS DOUBLE) / (sum(k) + sum(d)) AS prop
FROM parts WHERE player_id IS NOT NULL GROUP BY player_id"""

# ----------------------------------------------------------------- feeds and landing

_KILL_FEED = f"""kill_feed AS (
  SELECT file_path, TRY_CAST({_PARENT} AS BIGINT) AS series_id, {_FILE} AS file_name,
         {_int('matchId')} AS match_id, {_int('roundId')} AS round_id, CAST({_int('roundNumber')} AS INTEGER) AS round_number,
         {_int('killId')} AS kill_id, {_int('killerId')} AS killer_id, {_int('victimId')} AS victim_id,
         {_cell('weapon')} AS weapon, {_cell('damageType')} AS damage_type,
         {_int('killerTeamId')} AS killer_team_id, {_int('victimTeamId')} AS victim_team_id
  FROM kill_rows
  WHERE NOT ({_bad('matchId')} OR {_bad('roundId')} OR {_bad('roundNumber')} OR {_bad('killId')} OR
             {_bad('killerId')} OR {_bad('victimId')} OR {_bad('killerTeamId')} OR {_bad('victimTeamId')}))"""

_ECON_FEED = f"""econ_feed AS (
  SELECT TRY_CAST({_PARENT} AS BIGINT) AS series_id, {_int('roundId')} AS round_id, {_int('playerId')} AS player_id,
         {_cell('weapon')} AS weapon
  FROM econ_rows WHERE NOT ({_bad('roundId')} OR {_bad('playerId')}))"""

KILL_FEED_TABLE_SQL = f"WITH {_KILL_FEED} SELECT * EXCLUDE (file_path) FROM kill_feed"

ECON_FEED_TABLE_SQL = f"WITH {_ECON_FEED} SELECT * FROM econ_feed"

CSV_WEAPON_MISMATCH_SQL = f"""WITH {_KILL_FEED}, {_ECON_FEED}
SELECT lower(k.weapon) AS weapon, count(*) AS n
FROM kill_feed k JOIN econ_feed e ON k.round_id = e.round_id AND k.killer_id = e.player_id
WHERE k.file_name = 'kill.csv' AND lower(k.weapon) <> lower(e.weapon)
GROUP BY lower(k.weapon)"""

WEAPON_SPELLINGS_SQL = """WITH raw AS (SELECT 'kill' AS source, weapon AS raw FROM kill_rows
                    UNION ALL SELECT 'econ', weapon FROM econ_rows),
c AS (SELECT source, raw, count(*) AS n FROM raw GROUP BY source, raw),
nm AS (SELECT *, CASE WHEN lower(trim(raw)) IN ('', 'na') THEN NULL ELSE lower(trim(raw)) END AS normalized FROM c)
SELECT source, raw, normalized, n,
       coalesce(normalized IN (SELECT weaponName FROM weapons), false) AS known FROM nm"""

UNKNOWN_PLAYERS_SQL = f"""WITH {_ALL_EVENTS}, {_KILL_FEED},
named AS (SELECT 'nested' AS source, unnest(list_distinct([playerId, referencePlayerId])) AS player_id
          FROM all_ev WHERE eventType = 'kill'
          UNION ALL
          SELECT 'csv', unnest(list_distinct([killer_id, victim_id])) FROM kill_feed)
SELECT player_id, source, count(*) AS kills FROM named
WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT id FROM players)
GROUP BY player_id, source"""

FEED_KILL_DIFFERENCES_SQL = f"""WITH {_ALL_EVENTS}, {_KILL_FEED},
u AS (SELECT killId AS kill_id, playerId AS k, referencePlayerId AS v, true AS n, false AS c FROM all_ev
      WHERE killId IS NOT NULL AND eventType = 'kill'
      UNION ALL
      SELECT kill_id, killer_id, victim_id, false, true FROM kill_feed
      WHERE file_name = 'kill.csv' AND kill_id IS NOT NULL)
SELECT kill_id, bool_or(n) AS in_nested, bool_or(c) AS in_csv,
       CASE WHEN bool_or(n) AND bool_or(c) THEN count(DISTINCT (k, v)) = 1 END AS agree
FROM u GROUP BY kill_id"""

MATCH_ROUND_SUMMARY_SQL = f"""WITH {_ALL_EVENTS}, {_KILL_FEED},
u AS (SELECT match_id, roundId AS round_id, CASE WHEN eventType = 'kill' THEN killId END AS nk, NULL::BIGINT AS ck,
             CASE WHEN eventType = 'plant' THEN bombId END AS pl, CASE WHEN eventType = 'defuse' THEN bombId END AS df
      FROM all_ev
      UNION ALL
      SELECT match_id, round_id, NULL, kill_id, NULL, NULL FROM kill_feed WHERE file_name = 'kill.csv')
SELECT match_id, round_id, count(DISTINCT nk) AS nested_kills, count(DISTINCT ck) AS csv_kills,
       count(DISTINCT pl) AS plants, count(DISTINCT df) AS defuses
FROM u WHERE match_id IS NOT NULL AND round_id IS NOT NULL GROUP BY match_id, round_id"""

KILL_TEAM_CONFLICTS_SQL = f"""WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_KILL_FEED},
rt AS (SELECT series_id, player_id, list_sort(list_distinct(list(team_id))) AS roster_team_ids
       FROM roster GROUP BY series_id, player_id)
SELECT k.series_id, k.kill_id, k.killer_id, k.killer_team_id AS file_team_id, rt.roster_team_ids
FROM kill_feed k JOIN rt ON k.series_id = rt.series_id AND k.killer_id = rt.player_id
WHERE k.file_name = 'kill.csv' AND k.killer_team_id IS NOT NULL
  AND NOT list_contains(rt.roster_team_ids, k.killer_team_id)"""

KILL_LINES_PER_DIRECTORY_SQL = f"""SELECT {_PARENT} AS series_dir, count(*) AS lines,
       count(DISTINCT (matchId, roundId, roundNumber, killId, killerId, victimId, weapon, damageType,
                       killerTeamId, victimTeamId)) AS distinct_lines,
       count(DISTINCT file_path) AS files
FROM kill_rows GROUP BY ALL"""

EMPTY_LANDINGS_SQL = f"""SELECT DISTINCT series_dir FROM landed_files
WHERE series_dir NOT IN (SELECT {_PARENT} FROM kill_rows WHERE {_PARENT} IS NOT NULL)"""

PENDING_SERIES_SQL = f"""WITH {_REGIONAL}
SELECT DISTINCT series_id, 'https://example.org/series/' || CAST(series_id AS VARCHAR) AS url FROM regional
WHERE CAST(series_id AS VARCHAR) NOT IN (SELECT series_dir FROM landed_files)"""

_BOTH_FEEDS = ["match_id", "round_id", "round_number", "killer_id", "victim_id", "weapon", "damage_type"]

MERGED_KILL_TABLE_SQL = f"""WITH {_ALL_EVENTS}, {_KILL_FEED},
f AS (SELECT kill_id, min(match_id) AS match_id, min(round_id) AS round_id, min(round_number) AS round_number,
             min(killer_id) AS killer_id, min(victim_id) AS victim_id, min(lower(weapon)) AS weapon,
             min(lower(damage_type)) AS damage_type
      FROM kill_feed WHERE kill_id IS NOT NULL GROUP BY kill_id),
n AS (SELECT killId AS kill_id, min(match_id) AS match_id, min(roundId) AS round_id, min(roundNumber) AS round_number,
             min(roundTimeMillis) AS round_time_millis, min(playerId) AS killer_id, min(referencePlayerId) AS victim_id,
             min(lower(w.weaponName)) AS weapon, min(lower(damageType)) AS damage_type
      FROM all_ev e LEFT JOIN weapons w ON e.weaponId = w.weaponId
      WHERE eventType = 'kill' AND killId IS NOT NULL GROUP BY killId)
SELECT kill_id, CASE WHEN n.kill_id IS NULL THEN 'files' WHEN f.kill_id IS NULL THEN 'nested' ELSE 'both' END AS source,
       {', '.join(f'coalesce(f.{c}, n.{c}) AS {c}' for c in _BOTH_FEEDS)}, n.round_time_millis,
       CAST({' + '.join(f'coalesce(CAST(f.{c} <> n.{c} AS INTEGER), 0)' for c in _BOTH_FEEDS)} AS BIGINT) AS conflicts
FROM f FULL JOIN n USING (kill_id)"""

COLLECTION_AUDIT_SQL = f"""WITH {_REGIONAL}, {_ALL_EVENTS}, {_KILL_FEED},
ids AS (SELECT DISTINCT series_id, CAST(series_id AS VARCHAR) IN (SELECT series_dir FROM landed_files) AS landed FROM regional),
listed AS (SELECT DISTINCT id AS series_id, m.id AS match_id FROM (SELECT id, unnest(matches) AS m FROM series_docs)
           WHERE m.id IS NOT NULL),
landed_rounds AS (SELECT DISTINCT series_id, match_id, round_id FROM kill_feed
                  WHERE match_id IS NOT NULL AND round_id IS NOT NULL),
played_rounds AS (SELECT DISTINCT l.series_id, l.match_id, e.roundId AS round_id FROM listed l JOIN all_ev e USING (match_id)
                  WHERE e.eventType = 'kill' AND e.roundId IS NOT NULL),
counted AS (
  SELECT series_id, landed, (SELECT count(*) FROM listed l WHERE l.series_id = i.series_id) AS matches,
         (SELECT count(*) FROM (FROM played_rounds EXCEPT FROM landed_rounds) r WHERE r.series_id = i.series_id) AS missing_rounds,
         (SELECT count(*) FROM (FROM landed_rounds EXCEPT FROM played_rounds) r WHERE r.series_id = i.series_id) AS extra_rounds,
         (SELECT count(*) FROM kill_feed k WHERE k.series_id = i.series_id) AS lines,
         (SELECT count(*) FROM (FROM listed EXCEPT SELECT series_id, match_id FROM kill_feed) m
          WHERE m.series_id = i.series_id) AS missing_matches
  FROM ids i)
SELECT series_id, landed, matches, missing_rounds, extra_rounds,
       CASE WHEN NOT landed THEN 'pending' WHEN lines = 0 THEN 'failed' WHEN matches = 0 THEN 'unchecked'
            WHEN missing_rounds > 0 OR missing_matches > 0 THEN 'partial' ELSE 'complete' END AS status
FROM counted"""

LANDING_STATUS_SQL = """SELECT series_dir, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(file_name) AS files, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       coalesce(bool_or(file_name = 'kill.csv' AND bytes > 0), false) AS has_kill
FROM landed_files GROUP BY series_dir"""

DAILY_LANDING_COUNTS_SQL = """SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(DISTINCT series_dir) AS dirs,
       count(file_name) AS files, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM landed_files GROUP BY ALL"""


# Series ids with a catalogue row in a tournament of any known region.
_ANY_REGION_SCOPE = """scope AS (
  SELECT DISTINCT s.id AS series_id FROM series s
  WHERE s.eventId IN (SELECT t.id FROM tournaments t JOIN regions r ON t.regionId = r.regionId))"""

DUEL_WIN_RATES_BY_REGION_SQL = f"""WITH {_ANY_REGION_SCOPE},\n{_ROSTER},\n{_CSV_FACTS},
{_SERIES_ORDERED}, {_FIRST_SERIES},
series_region AS (
  SELECT CAST(f.id AS VARCHAR) AS source_dir, r.regionName AS region_name
  FROM first_series f JOIN tournaments t ON f.eventId = t.id JOIN regions r ON t.regionId = r.regionId),
duels AS (SELECT * FROM facts_src WHERE killer_weapon IN {_RIFLE} AND victim_weapon IN {_RIFLE}),
placed AS (SELECT d.*, sr.region_name FROM duels d JOIN series_region sr ON d.source_dir = sr.source_dir),
parties AS (SELECT region_name, killer_id AS player_id, killer_ign AS ign, 1 AS won FROM placed
            UNION ALL SELECT region_name, victim_id, victim_ign, 0 FROM placed)
SELECT region_name, player_id, ign, CAST(sum(won) AS BIGINT) AS n, count(*) AS total,
       CAST(sum(won) AS DOUBLE) / count(*) AS prop
FROM parties GROUP BY region_name, player_id, ign HAVING sum(won) > 0"""

SCOPED_ENRICHED_EVENTS_SQL = f"""WITH {_SEASON_SCOPE},\n{_ROSTER},
enriched AS ({ENRICHED_EVENTS_SQL})
SELECT * FROM enriched WHERE match_id IN (SELECT match_id FROM bridge)"""

ROUND_TEAM_ECONOMY_SQL = f"""WITH {_ALL_ECON},
purchases AS (SELECT DISTINCT * FROM all_ec),
listed AS (SELECT DISTINCT series_id, m.id AS match_id
           FROM (SELECT id AS series_id, unnest(matches) AS m FROM series_docs) WHERE m.id IS NOT NULL),
sides AS (SELECT DISTINCT series_id, ps.playerId AS player_id, ps.teamNumber AS team_number
          FROM (SELECT id AS series_id, unnest(playerStats) AS ps FROM series_docs)
          WHERE ps.teamNumber IS NOT NULL)
SELECT p.match_id, p.roundId AS round_id, l.series_id, s.team_number,
       count(DISTINCT p.playerId) AS players, CAST(coalesce(sum(p.loadoutValue), 0) AS BIGINT) AS loadout_value
FROM purchases p JOIN listed l ON p.match_id = l.match_id
JOIN sides s ON l.series_id IS NOT DISTINCT FROM s.series_id AND p.playerId IS NOT DISTINCT FROM s.player_id
GROUP BY p.match_id, p.roundId, l.series_id, s.team_number"""

LANDING_DELAYS_SQL = f"""WITH {_REGIONAL},
starts AS (
  SELECT series_id, CASE
    WHEN regexp_full_match(start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
      THEN try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ')
    WHEN regexp_full_match(start_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(start_date, '%Y-%m-%d')
  END AS start_ts
  FROM regional),
first_landed AS (SELECT series_dir, min(landed_at) AS first_landed_at FROM landed_files GROUP BY series_dir)
SELECT s.series_id, s.start_ts, f.first_landed_at,
       (epoch_us(f.first_landed_at) - epoch_us(s.start_ts)) / 3600000000.0 AS delay_hours
FROM starts s JOIN first_landed f ON CAST(s.series_id AS VARCHAR) = f.series_dir
WHERE s.start_ts IS NOT NULL"""


DUEL_DISTANCES_SQL = f"""WITH {_ALL_EVENTS}, {_ALL_LOC},
k AS (SELECT * FROM all_ev WHERE killId IS NOT NULL AND damageType = 'weapon')
SELECT k.match_id, k.roundId AS round_id, k.killId AS kill_id, k.playerId AS killer_id,
       k.referencePlayerId AS victim_id, k.roundTimeMillis AS round_time_millis,
       a.locationX AS killer_x, a.locationY AS killer_y, b.locationX AS victim_x, b.locationY AS victim_y,
       sqrt(pow(a.locationX - b.locationX, 2) + pow(a.locationY - b.locationY, 2)) AS distance
FROM k
LEFT JOIN all_loc a ON a.match_id = k.match_id AND a.roundNumber = k.roundNumber
     AND a.roundTimeMillis = k.roundTimeMillis AND a.playerId = k.playerId
LEFT JOIN all_loc b ON b.match_id = k.match_id AND b.roundNumber = k.roundNumber
     AND b.roundTimeMillis = k.roundTimeMillis AND b.playerId = k.referencePlayerId"""

DISTANCE_BAND_DUEL_RATES_SQL = f"""WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_NESTED_FACTS},
dist AS ({DUEL_DISTANCES_SQL}),
duels AS (SELECT n.killer_weapon, n.victim_weapon, CAST(floor(d.distance / 1000) AS BIGINT) AS band
          FROM nested n JOIN dist d ON n.match_id = d.match_id AND n.kill_id = d.kill_id
          WHERE n.killer_weapon IN {_RIFLE} AND n.victim_weapon IN {_RIFLE} AND d.distance IS NOT NULL),
parties AS (SELECT band, killer_weapon AS weapon, 1 AS won FROM duels
            UNION ALL SELECT band, victim_weapon, 0 FROM duels)
SELECT band, weapon, CAST(sum(won) AS BIGINT) AS wins, count(*) AS total, CAST(sum(won) AS DOUBLE) / count(*) AS prop
FROM parties GROUP BY band, weapon"""


# One row per kill id: the line of the latest-landed file, then the largest
# path, then the largest killer and victim with missing ids first; the other
# cells only settle lines that agree on all of these.
UPSERT_KILL_FACTS_SQL = f"""WITH {_KILL_FEED},
arrivals AS (SELECT 'data/' || series_dir || '/' || file_name AS file_path, max(landed_at) AS landed_at
             FROM landed_files WHERE file_name IS NOT NULL GROUP BY 1),
lines AS (SELECT k.*, a.landed_at FROM kill_feed k JOIN arrivals a ON k.file_path = a.file_path
          WHERE k.kill_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kill_id ORDER BY landed_at DESC, file_path DESC,
             killer_id IS NULL DESC, killer_id DESC, victim_id IS NULL DESC, victim_id DESC,
             match_id DESC NULLS LAST, round_id DESC NULLS LAST, round_number DESC NULLS LAST,
             weapon DESC NULLS LAST, damage_type DESC NULLS LAST, killer_team_id DESC NULLS LAST,
             victim_team_id DESC NULLS LAST) AS k FROM lines)
SELECT kill_id, match_id, round_id, round_number, killer_id, victim_id, weapon, damage_type, killer_team_id,
       victim_team_id, landed_at
FROM ranked WHERE k = 1"""


WEAPON_CATEGORY_DUEL_LEADERBOARD_SQL = f"""{_SEASON_FACTS},
duels AS (SELECT * FROM facts WHERE killer_weapon_category = 'rifle' AND victim_weapon_category = 'rifle'),
parties AS (SELECT killer_id AS player_id, killer_ign AS ign, 1 AS won FROM duels
            UNION ALL SELECT victim_id, victim_ign, 0 FROM duels),
rates AS (SELECT player_id, ign, CAST(sum(won) AS BIGINT) AS n, count(*) AS total,
                 CAST(sum(won) AS DOUBLE) / count(*) AS prop
          FROM parties GROUP BY player_id, ign HAVING sum(won) > 0),
{_LAST_TEAM},
ranked AS (
  SELECT row_number() OVER (ORDER BY r.prop DESC, r.n DESC, r.player_id ASC NULLS LAST, r.ign ASC NULLS LAST) AS rank,
         r.ign, l.last_team, r.n, r.total, r.prop
  FROM rates r JOIN last_team l ON r.player_id IS NOT DISTINCT FROM l.player_id
  WHERE r.total >= 200)
SELECT * FROM ranked WHERE rank <= 20"""

PLAYER_DISTANCE_WIN_RATES_SQL = f"""WITH {_SEASON_SCOPE},\n{_ROSTER},\n{_NESTED_FACTS},
dist AS ({DUEL_DISTANCES_SQL}),
duels AS (SELECT n.killer_id, n.victim_id, n.killer_ign, n.victim_ign,
                 CAST(floor(d.distance / 1000) AS BIGINT) AS band
          FROM nested n JOIN dist d ON n.match_id = d.match_id AND n.kill_id = d.kill_id
          WHERE n.killer_weapon IN {_RIFLE} AND n.victim_weapon IN {_RIFLE} AND d.distance IS NOT NULL),
parties AS (SELECT killer_id AS player_id, killer_ign AS ign, band, 1 AS won FROM duels
            UNION ALL SELECT victim_id, victim_ign, band, 0 FROM duels)
SELECT player_id, ign, band, CAST(sum(won) AS BIGINT) AS n, count(*) AS total,
       CAST(sum(won) AS DOUBLE) / count(*) AS prop
FROM parties GROUP BY player_id, ign, band HAVING sum(won) > 0"""


REVENGE_CHAINS_SQL = f"""WITH RECURSIVE {_ALL_EVENTS},
k AS (SELECT DISTINCT match_id AS m, roundId AS r, roundTimeMillis AS t, playerId AS killer, referencePlayerId AS victim
      FROM all_ev WHERE eventType = 'kill' AND match_id IS NOT NULL AND roundId IS NOT NULL AND roundTimeMillis IS NOT NULL
        AND playerId <> referencePlayerId),
chains AS (SELECT m, r, t, killer, 1 AS n FROM k
           UNION SELECT k.m, k.r, k.t, k.killer, c.n + 1 FROM chains c JOIN k ON k.m = c.m AND k.r = c.r AND k.victim = c.killer AND k.t > c.t)
SELECT m AS match_id, r AS round_id, n AS kills, t AS ended_at_millis, killer AS last_killer_id FROM (
  SELECT *, row_number() OVER (PARTITION BY m, r ORDER BY n DESC, t, killer) AS k FROM chains) WHERE k = 1"""

PLAYER_SURVIVAL_CURVES_SQL = f"""WITH {_ALL_EVENTS}, {_ALL_ECON},
played AS (SELECT DISTINCT match_id AS m, roundId AS r, playerId AS p FROM all_ec WHERE roundId IS NOT NULL AND playerId IS NOT NULL),
ended AS (SELECT p, dies, CASE WHEN dies THEN died ELSE over END AS t FROM (
  SELECT p, EXISTS (SELECT 1 FROM all_ev e WHERE e.match_id = m AND e.roundId = r AND e.eventType = 'kill' AND e.referencePlayerId = p) AS dies,
         (SELECT min(roundTimeMillis) FROM all_ev e WHERE e.match_id = m AND e.roundId = r AND e.eventType = 'kill' AND e.referencePlayerId = p) AS died,
         (SELECT max(roundTimeMillis) FROM all_ev e WHERE e.match_id = m AND e.roundId = r) AS over FROM played)),
steps AS (SELECT d.p, d.t, count(*) AS deaths, any_value(n) AS at_risk
          FROM ended d, LATERAL (SELECT count(*) AS n FROM ended o WHERE o.p = d.p AND o.t >= d.t) WHERE d.dies AND d.t IS NOT NULL GROUP BY 1, 2)
SELECT p AS player_id, t AS round_time_millis, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY p ORDER BY t) AS survival FROM steps"""

PLAYER_WIN_PROBABILITY_ADDED_SQL = f"""WITH {_ALL_EVENTS},
listed AS (SELECT m.id AS match_id, p.playerId AS player, min(p.teamNumber) AS side
           FROM (SELECT unnest(matches) AS m, playerStats FROM series_docs) s, unnest(s.playerStats) AS u(p)
           WHERE p.teamNumber IN (1, 2) GROUP BY 1, 2 HAVING min(p.teamNumber) = max(p.teamNumber)),
acts AS (SELECT e.*, l.side, CASE WHEN roundNumber <= 12 THEN 0 WHEN roundNumber <= 24 THEN 1 ELSE roundNumber % 2 END AS swapped
         FROM (SELECT DISTINCT * FROM all_ev) e JOIN listed l ON l.match_id = e.match_id AND l.player = e.playerId
         WHERE roundNumber IS NOT NULL),
votes AS (SELECT match_id, CASE WHEN (side + swapped + CASE eventType WHEN 'defuse' THEN 1 ELSE 0 END) % 2 = 1 THEN 1 ELSE -1 END AS v
          FROM acts WHERE eventType IN ('plant', 'defuse')),
began AS (SELECT match_id, sum(v) AS v FROM votes GROUP BY 1 HAVING sum(v) <> 0),
signed AS (SELECT a.*, sign(coalesce(b.v, (SELECT sum(v) FROM votes))) * CASE WHEN (side + swapped) % 2 = 1 THEN 1 ELSE -1 END AS toward
           FROM acts a LEFT JOIN began b USING (match_id))
SELECT s.playerId AS player_id, p.ign, count(*) AS actions,
       sum(toward * (attackingWinProbabilityAfter - attackingWinProbabilityBefore)) AS win_probability_added
FROM signed s LEFT JOIN players p ON p.id = s.playerId
WHERE attackingWinProbabilityAfter - attackingWinProbabilityBefore IS NOT NULL AND toward <> 0 GROUP BY 1, 2"""

NEAREST_POSITION_SAMPLES_SQL = f"""WITH {_ALL_EVENTS}, {_ALL_LOC},
acts AS (SELECT row_number() OVER () AS row_id, * FROM all_ev),
ranked AS (SELECT a.row_id, l.locationX AS x, l.locationY AS y, l.viewRadians AS v, l.roundTimeMillis - a.roundTimeMillis AS gap,
                  row_number() OVER (PARTITION BY a.row_id ORDER BY abs(l.roundTimeMillis - a.roundTimeMillis), l.roundTimeMillis,
                    l.locationX NULLS LAST, l.locationY NULLS LAST, l.viewRadians NULLS LAST) AS k
           FROM acts a JOIN all_loc l ON l.match_id = a.match_id AND l.roundNumber = a.roundNumber AND l.playerId = a.playerId
           WHERE a.roundTimeMillis IS NOT NULL AND l.roundTimeMillis IS NOT NULL)
SELECT a.match_id, a.roundId AS round_id, a.roundNumber AS round_number, a.roundTimeMillis AS round_time_millis, a.eventType AS event_type,
       a.playerId AS player_id, a.killId AS kill_id, a.bombId AS bomb_id, x AS location_x, y AS location_y, v AS view_radians, gap AS gap_millis
FROM acts a LEFT JOIN ranked r ON r.row_id = a.row_id AND r.k = 1"""

CATALOGUE_HISTORY_SQL = f"""WITH {_SERIES_ORDERED},
scrapes AS (SELECT id, eventId AS event_id, eventName AS event_name, startDate AS start_date, team1.id AS team1_id, team1.name AS team1_name,
                   team2.id AS team2_id, team2.name AS team2_name, row_number() OVER (PARTITION BY id ORDER BY rn) AS scrape FROM series_o),
changes AS (SELECT s.*, NOT EXISTS (SELECT 1 FROM scrapes b WHERE b.id = s.id AND b.scrape = s.scrape - 1
              AND ROW(b.event_id, b.event_name, b.start_date, b.team1_id, b.team1_name, b.team2_id, b.team2_name)
                  IS NOT DISTINCT FROM ROW(s.event_id, s.event_name, s.start_date, s.team1_id, s.team1_name, s.team2_id, s.team2_name)) AS new
            FROM scrapes s),
counted AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY id ORDER BY scrape) AS version FROM changes)
SELECT * EXCLUDE (v), v AS version, v = max(v) OVER (PARTITION BY id) AS is_current FROM (
  SELECT id, version AS v, min(scrape) AS first_scrape, max(scrape) AS last_scrape,
         event_id, event_name, start_date, team1_id, team1_name, team2_id, team2_name FROM counted GROUP BY ALL)"""

AGENT_LINEUPS_SQL = f"""WITH RECURSIVE {_ALL_ECON},
listed AS (SELECT DISTINCT m.id AS match_id, p.playerId AS player, p.teamNumber AS side
           FROM (SELECT unnest(matches) AS m, playerStats FROM series_docs) s, unnest(s.playerStats) AS u(p) WHERE p.teamNumber IN (1, 2)),
picks AS (SELECT DISTINCT match_id, side, agentId AS agent FROM listed l JOIN all_ec e USING (match_id)
          WHERE e.playerId = l.player AND agentId IS NOT NULL),
subsets AS (SELECT match_id, side, agent AS last, [agent] AS agents FROM picks
            UNION ALL SELECT s.match_id, s.side, p.agent, list_append(s.agents, p.agent)
            FROM subsets s JOIN picks p ON p.match_id = s.match_id AND p.side = s.side AND p.agent > s.last),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT match_id, side FROM picks))
SELECT agents, count(*) AS lineups, count(*) / any_value(n) AS share FROM subsets, total
WHERE len(agents) >= 2 GROUP BY agents HAVING count(*) * 100 >= any_value(n)"""

STREAMING_DUELS_SQL = f"""WITH kills AS (
  SELECT {_int('matchId')} AS match_id, {_int('roundId')} AS round_id, TRY_CAST({_int('roundNumber')} AS INTEGER) AS round_number,
         {_int('killId')} AS kill_id, {_int('killerId')} AS killer_id, {_int('victimId')} AS victim_id, lower({_cell('weapon')}) AS killer_weapon
  FROM kill_rows WHERE contains({_FILE}, 'kill.csv') AND {_int('killId')} IS NOT NULL AND {_cell('damageType')} = 'weapon'),
buys AS (SELECT {_int('roundId')} AS round_id, {_int('playerId')} AS player_id, lower({_cell('weapon')}) AS victim_weapon
         FROM econ_rows WHERE contains({_FILE}, 'econ.csv'))
SELECT k.*, b.victim_weapon FROM kills k JOIN buys b ON b.round_id IS NOT DISTINCT FROM k.round_id AND b.player_id IS NOT DISTINCT FROM k.victim_id
WHERE killer_weapon IN {_RIFLE} AND victim_weapon IN {_RIFLE}"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per result table name."""
    return {
        "season_scope": SEASON_SCOPE_SQL,
        "main_event_catalogue": MAIN_EVENT_CATALOGUE_SQL,
        "regional_catalogue": REGIONAL_CATALOGUE_SQL,
        "catalogue_outside_regions": CATALOGUE_OUTSIDE_REGIONS_SQL,
        "series_per_region": SERIES_PER_REGION_SQL,
        "duplicate_series_ids": DUPLICATE_SERIES_IDS_SQL,
        "catalogue_upsert": CATALOGUE_UPSERT_SQL,
        "team_pair_meetings": TEAM_PAIR_MEETINGS_SQL,
        "catalogue_document_team_conflicts": CATALOGUE_DOCUMENT_TEAM_CONFLICTS_SQL,
        "series_teams": SERIES_TEAMS_SQL,
        "series_teams_wide": SERIES_TEAMS_WIDE_SQL,
        "series_roster": SERIES_ROSTER_SQL,
        "series_matches": SERIES_MATCHES_SQL,
        "last_team": LAST_TEAM_SQL,
        "player_series_counts": PLAYER_SERIES_COUNTS_SQL,
        "players_on_both_sides": PLAYERS_ON_BOTH_SIDES_SQL,
        "latest_team_rosters": LATEST_TEAM_ROSTERS_SQL,
        "orphan_matches": ORPHAN_MATCHES_SQL,
        "csv_kill_facts": CSV_KILL_FACTS_SQL,
        "duel_win_rates": DUEL_WIN_RATES_SQL,
        "duel_leaderboard": DUEL_LEADERBOARD_SQL,
        "rifle_duel_win_rates": RIFLE_DUEL_WIN_RATES_SQL,
        "team_duel_win_rates": TEAM_DUEL_WIN_RATES_SQL,
        "head_to_head_duels": HEAD_TO_HEAD_DUELS_SQL,
        "weapon_matchup_rates": WEAPON_MATCHUP_RATES_SQL,
        "kills_above_expected": KILLS_ABOVE_EXPECTED_SQL,
        "player_weapon_usage": PLAYER_WEAPON_USAGE_SQL,
        "weapon_kill_counts": WEAPON_KILL_COUNTS_SQL,
        "nested_kill_facts": NESTED_KILL_FACTS_SQL,
        "nested_duel_win_rates": NESTED_DUEL_WIN_RATES_SQL,
        "reconcile_rounds": RECONCILE_ROUNDS_SQL,
        "enriched_events": ENRICHED_EVENTS_SQL,
        "weapon_mismatch": WEAPON_MISMATCH_SQL,
        "match_events_table": MATCH_EVENTS_TABLE_SQL,
        "streaming_match_events": MATCH_EVENTS_TABLE_SQL,
        "agent_usage": AGENT_USAGE_SQL,
        "weapon_buy_shares": WEAPON_BUY_SHARES_SQL,
        "location_grid_counts": LOCATION_GRID_COUNTS_SQL,
        "player_match_box_scores": PLAYER_MATCH_BOX_SCORES_SQL,
        "opening_duels": OPENING_DUELS_SQL,
        "trade_kills": TRADE_KILLS_SQL,
        "players_remaining": PLAYERS_REMAINING_SQL,
        "player_team_history": PLAYER_TEAM_HISTORY_SQL,
        "kill_feed_table": KILL_FEED_TABLE_SQL,
        "streaming_kill_feed_ingest": KILL_FEED_TABLE_SQL,
        "econ_feed_table": ECON_FEED_TABLE_SQL,
        "csv_weapon_mismatch": CSV_WEAPON_MISMATCH_SQL,
        "weapon_spellings": WEAPON_SPELLINGS_SQL,
        "unknown_players": UNKNOWN_PLAYERS_SQL,
        "feed_kill_differences": FEED_KILL_DIFFERENCES_SQL,
        "match_round_summary": MATCH_ROUND_SUMMARY_SQL,
        "kill_team_conflicts": KILL_TEAM_CONFLICTS_SQL,
        "kill_lines_per_directory": KILL_LINES_PER_DIRECTORY_SQL,
        "empty_landings": EMPTY_LANDINGS_SQL,
        "merged_kill_table": MERGED_KILL_TABLE_SQL,
        "collection_audit": COLLECTION_AUDIT_SQL,
        "pending_series": PENDING_SERIES_SQL,
        "streaming_pending_series": PENDING_SERIES_SQL,
        "streaming_landing_status": LANDING_STATUS_SQL,
        "daily_landing_counts": DAILY_LANDING_COUNTS_SQL,
        "duel_win_rates_by_region": DUEL_WIN_RATES_BY_REGION_SQL,
        "scoped_enriched_events": SCOPED_ENRICHED_EVENTS_SQL,
        "round_team_economy": ROUND_TEAM_ECONOMY_SQL,
        "landing_delays": LANDING_DELAYS_SQL,
        "duel_distances": DUEL_DISTANCES_SQL,
        "distance_band_duel_rates": DISTANCE_BAND_DUEL_RATES_SQL,
        "upsert_kill_facts": UPSERT_KILL_FACTS_SQL,
        "weapon_category_duel_leaderboard": WEAPON_CATEGORY_DUEL_LEADERBOARD_SQL,
        "player_distance_win_rates": PLAYER_DISTANCE_WIN_RATES_SQL,
        "streaming_duel_win_rates": DUEL_WIN_RATES_SQL,
        "streaming_duels": STREAMING_DUELS_SQL,
        "revenge_chains": REVENGE_CHAINS_SQL,
        "player_survival_curves": PLAYER_SURVIVAL_CURVES_SQL,
        "player_win_probability_added": PLAYER_WIN_PROBABILITY_ADDED_SQL,
        "nearest_position_samples": NEAREST_POSITION_SAMPLES_SQL,
        "catalogue_history": CATALOGUE_HISTORY_SQL,
        "agent_lineups": AGENT_LINEUPS_SQL,
        "streaming_duel_leaderboard": DUEL_LEADERBOARD_SQL,
    }

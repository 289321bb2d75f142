SELECT 'passing' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM passing) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season
UNION ALL
SELECT 'defense' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM defense) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season
UNION ALL
SELECT 'possession' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM possession) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM goal_shot_creation) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season
UNION ALL
SELECT 'misc' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM misc) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season
UNION ALL
SELECT 'shooting' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM shooting) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season
UNION ALL
SELECT 'playing_time' AS stat_type, s.league, s.season, count(*) AS standard_keys,
  count(m.league) AS matched_keys, count(*) - count(m.league) AS missing_keys,
  CAST(count(m.league) AS DOUBLE) / count(*) AS coverage
FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard) s LEFT JOIN (SELECT DISTINCT league, season, team, player, nation, born FROM playing_time) m ON s.league IS NOT DISTINCT FROM m.league AND s.season IS NOT DISTINCT FROM m.season AND s.team IS NOT DISTINCT FROM m.team AND s.player IS NOT DISTINCT FROM m.player AND s.nation IS NOT DISTINCT FROM m.nation AND s.born IS NOT DISTINCT FROM m.born
GROUP BY s.league, s.season

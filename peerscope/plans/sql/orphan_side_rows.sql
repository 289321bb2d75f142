SELECT 'passing' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM passing p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born
UNION ALL
SELECT 'defense' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM defense p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born
UNION ALL
SELECT 'possession' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM possession p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM goal_shot_creation p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born
UNION ALL
SELECT 'misc' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM misc p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born
UNION ALL
SELECT 'shooting' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM shooting p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born
UNION ALL
SELECT 'playing_time' AS stat_type, league, season, team, player, nation, born, count(*) AS rows FROM playing_time p
WHERE NOT EXISTS (SELECT 1 FROM standard s WHERE s.league IS NOT DISTINCT FROM p.league AND s.season IS NOT DISTINCT FROM p.season AND s.team IS NOT DISTINCT FROM p.team AND s.player IS NOT DISTINCT FROM p.player AND s.nation IS NOT DISTINCT FROM p.nation AND s.born IS NOT DISTINCT FROM p.born) GROUP BY league, season, team, player, nation, born

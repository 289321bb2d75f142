SELECT 'standard' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM standard) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM standard)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM standard)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM standard GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'passing' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM passing) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM passing)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM passing)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM passing GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'defense' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM defense) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM defense)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM defense)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM defense GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'possession' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM possession) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM possession)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM possession)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM possession GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM goal_shot_creation) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM goal_shot_creation)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM goal_shot_creation)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM goal_shot_creation GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'misc' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM misc) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM misc)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM misc)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM misc GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'shooting' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM shooting) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM shooting)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM shooting)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM shooting GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r
UNION ALL
SELECT 'playing_time' AS stat_type, i.n AS input_rows, k.n AS kept_rows, i.n - k.n AS dropped_rows,
  i.n - d.n AS exact_repeat_rows, r.n AS refetch_keys
FROM (SELECT count(*) AS n FROM playing_time) i,
  (SELECT count(*) AS n FROM (SELECT DISTINCT league, season, team, player, nation, born FROM playing_time)) k,
  (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM playing_time)) d,
  (SELECT count(*) AS n FROM (SELECT 1 FROM playing_time GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) > 1)) r

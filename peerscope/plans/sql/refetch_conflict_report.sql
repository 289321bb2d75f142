WITH r AS (SELECT league, season, team, player, nation, born, fetched_at, CASE WHEN regexp_matches(regexp_replace(playing_time_min, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN CAST(regexp_replace(playing_time_min, '^\s+|\s+$', '', 'g') AS BIGINT) END AS m FROM standard),
g AS (SELECT league, season, team, player, nation, born, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS f, max(fetched_at) AS l
  FROM r GROUP BY league, season, team, player, nation, born HAVING count(DISTINCT fetched_at) >= 2),
x AS (SELECT g.league, g.season, g.team, g.player, g.nation, g.born, g.fetches, g.f AS first_fetched_at, g.l AS last_fetched_at,
  (SELECT max(r.m) FROM r WHERE r.league IS NOT DISTINCT FROM g.league AND r.season IS NOT DISTINCT FROM g.season AND r.team IS NOT DISTINCT FROM g.team AND r.player IS NOT DISTINCT FROM g.player AND r.nation IS NOT DISTINCT FROM g.nation AND r.born IS NOT DISTINCT FROM g.born AND r.fetched_at = g.f) AS first_minutes,
  (SELECT max(r.m) FROM r WHERE r.league IS NOT DISTINCT FROM g.league AND r.season IS NOT DISTINCT FROM g.season AND r.team IS NOT DISTINCT FROM g.team AND r.player IS NOT DISTINCT FROM g.player AND r.nation IS NOT DISTINCT FROM g.nation AND r.born IS NOT DISTINCT FROM g.born AND r.fetched_at = g.l) AS last_minutes FROM g)
SELECT * FROM x WHERE first_minutes IS DISTINCT FROM last_minutes

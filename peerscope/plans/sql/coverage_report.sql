SELECT league, season, count(*) AS rows,
  count(DISTINCT {'t': team, 'p': player, 'n': nation, 'b': born}) AS keys,
  count(DISTINCT team) AS teams
FROM standard GROUP BY league, season ORDER BY league, season

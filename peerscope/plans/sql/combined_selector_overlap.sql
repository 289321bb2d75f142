WITH d AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_mp ASC NULLS FIRST, playing_time_starts ASC NULLS FIRST, playing_time_min ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, performance_gls ASC NULLS FIRST, performance_ast ASC NULLS FIRST, performance_g_plus_a ASC NULLS FIRST, performance_pk ASC NULLS FIRST, performance_crdy ASC NULLS FIRST, performance_crdr ASC NULLS FIRST, expected_xg ASC NULLS FIRST, expected_npxg ASC NULLS FIRST, expected_xag ASC NULLS FIRST, progression_prgc ASC NULLS FIRST, progression_prgp ASC NULLS FIRST, progression_prgr ASC NULLS FIRST, per_90_minutes_gls ASC NULLS FIRST, per_90_minutes_ast ASC NULLS FIRST, per_90_minutes_xg ASC NULLS FIRST, per_90_minutes_npxg ASC NULLS FIRST) AS _rn FROM standard) WHERE _rn = 1),
c AS (SELECT * FROM d WHERE league = 'Core 5 Leagues Combined')
SELECT c.league, c.season, c.team, c.player, c.nation, c.born, count(o.league) AS matches, min(o.league) AS source_league
FROM c LEFT JOIN d o ON c.season IS NOT DISTINCT FROM o.season AND c.team IS NOT DISTINCT FROM o.team AND c.player IS NOT DISTINCT FROM o.player AND c.nation IS NOT DISTINCT FROM o.nation AND c.born IS NOT DISTINCT FROM o.born AND o.league <> 'Core 5 Leagues Combined'
GROUP BY c.league, c.season, c.team, c.player, c.nation, c.born

SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, total_cmp ASC NULLS FIRST, total_att ASC NULLS FIRST, total_cmppct ASC NULLS FIRST, total_totdist ASC NULLS FIRST, total_prgdist ASC NULLS FIRST, short_cmppct ASC NULLS FIRST, medium_cmppct ASC NULLS FIRST, long_cmp ASC NULLS FIRST, long_att ASC NULLS FIRST, long_cmppct ASC NULLS FIRST, ast ASC NULLS FIRST, xag ASC NULLS FIRST, expected_xa ASC NULLS FIRST, kp ASC NULLS FIRST, final_third ASC NULLS FIRST, ppa ASC NULLS FIRST, crspa ASC NULLS FIRST, prgp ASC NULLS FIRST) AS _rn FROM passing) WHERE _rn = 1

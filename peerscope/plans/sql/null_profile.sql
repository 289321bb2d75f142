SELECT 'standard' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'playing_time_mp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_mp" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_mp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'playing_time_starts' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_starts" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_starts" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'playing_time_min' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_min" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_min" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'performance_gls' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_gls" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_gls")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_gls" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'performance_ast' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_ast" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_ast")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_ast" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'performance_g_plus_a' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_g_plus_a" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_g_plus_a")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_g_plus_a" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'performance_pk' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_pk" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_pk")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_pk" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'performance_crdy' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_crdy" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_crdy")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_crdy" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'performance_crdr' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_crdr" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_crdr")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_crdr" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'expected_xg' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "expected_xg" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("expected_xg")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "expected_xg" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'expected_npxg' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "expected_npxg" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("expected_npxg")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "expected_npxg" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'expected_xag' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "expected_xag" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("expected_xag")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "expected_xag" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'progression_prgc' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "progression_prgc" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("progression_prgc")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "progression_prgc" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'progression_prgp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "progression_prgp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("progression_prgp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "progression_prgp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'progression_prgr' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "progression_prgr" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("progression_prgr")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "progression_prgr" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'per_90_minutes_gls' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "per_90_minutes_gls" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("per_90_minutes_gls")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "per_90_minutes_gls" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'per_90_minutes_ast' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "per_90_minutes_ast" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("per_90_minutes_ast")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "per_90_minutes_ast" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'per_90_minutes_xg' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "per_90_minutes_xg" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("per_90_minutes_xg")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "per_90_minutes_xg" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'per_90_minutes_npxg' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "per_90_minutes_npxg" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("per_90_minutes_npxg")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "per_90_minutes_npxg" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'standard' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM standard
UNION ALL
SELECT 'passing' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'total_cmp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "total_cmp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("total_cmp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "total_cmp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'total_att' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "total_att" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("total_att")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "total_att" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'total_cmppct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "total_cmppct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("total_cmppct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "total_cmppct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'total_totdist' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "total_totdist" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("total_totdist")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "total_totdist" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'total_prgdist' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "total_prgdist" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("total_prgdist")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "total_prgdist" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'short_cmppct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "short_cmppct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("short_cmppct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "short_cmppct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'medium_cmppct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "medium_cmppct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("medium_cmppct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "medium_cmppct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'long_cmp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "long_cmp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("long_cmp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "long_cmp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'long_att' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "long_att" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("long_att")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "long_att" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'long_cmppct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "long_cmppct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("long_cmppct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "long_cmppct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'ast' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "ast" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("ast")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "ast" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'xag' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "xag" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("xag")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "xag" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'expected_xa' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "expected_xa" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("expected_xa")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "expected_xa" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'kp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "kp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("kp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "kp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'final_third' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "final_third" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("final_third")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "final_third" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'ppa' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "ppa" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("ppa")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "ppa" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'crspa' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "crspa" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("crspa")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "crspa" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'prgp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "prgp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("prgp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "prgp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'passing' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM passing
UNION ALL
SELECT 'defense' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'tackles_tkl' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "tackles_tkl" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("tackles_tkl")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "tackles_tkl" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'tackles_tklw' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "tackles_tklw" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("tackles_tklw")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "tackles_tklw" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'challenges_tkl' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "challenges_tkl" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("challenges_tkl")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "challenges_tkl" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'blocks_blocks' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "blocks_blocks" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("blocks_blocks")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "blocks_blocks" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'interceptions' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "interceptions" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("interceptions")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "interceptions" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'tkl_plus_int' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "tkl_plus_int" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("tkl_plus_int")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "tkl_plus_int" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'clr' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "clr" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("clr")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "clr" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'err' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "err" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("err")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "err" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'defense' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM defense
UNION ALL
SELECT 'possession' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'touches_touches' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "touches_touches" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("touches_touches")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "touches_touches" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'take_ons_att' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "take_ons_att" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("take_ons_att")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "take_ons_att" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'take_ons_succ' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "take_ons_succ" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("take_ons_succ")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "take_ons_succ" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'take_ons_succpct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "take_ons_succpct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("take_ons_succpct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "take_ons_succpct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'carries_carries' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "carries_carries" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("carries_carries")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "carries_carries" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'carries_prgc' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "carries_prgc" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("carries_prgc")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "carries_prgc" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'carries_cpa' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "carries_cpa" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("carries_cpa")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "carries_cpa" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'carries_mis' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "carries_mis" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("carries_mis")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "carries_mis" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'carries_dis' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "carries_dis" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("carries_dis")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "carries_dis" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'receiving_prgr' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "receiving_prgr" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("receiving_prgr")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "receiving_prgr" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'possession' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM possession
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'sca_sca' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "sca_sca" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("sca_sca")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "sca_sca" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'sca_sca90' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "sca_sca90" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("sca_sca90")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "sca_sca90" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'gca_gca' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "gca_gca" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("gca_gca")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "gca_gca" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'gca_gca90' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "gca_gca90" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("gca_gca90")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "gca_gca90" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'goal_shot_creation' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM goal_shot_creation
UNION ALL
SELECT 'misc' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'performance_crdy' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_crdy" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_crdy")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_crdy" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'performance_fls' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_fls" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_fls")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_fls" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'performance_fld' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_fld" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_fld")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_fld" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'performance_off' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_off" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_off")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_off" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'performance_crs' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_crs" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_crs")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_crs" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'performance_recov' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "performance_recov" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("performance_recov")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "performance_recov" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'aerial_duels_won' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "aerial_duels_won" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("aerial_duels_won")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "aerial_duels_won" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'aerial_duels_lost' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "aerial_duels_lost" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("aerial_duels_lost")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "aerial_duels_lost" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'aerial_duels_wonpct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "aerial_duels_wonpct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("aerial_duels_wonpct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "aerial_duels_wonpct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'misc' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM misc
UNION ALL
SELECT 'shooting' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'standard_gls' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "standard_gls" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("standard_gls")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "standard_gls" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'standard_sh' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "standard_sh" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("standard_sh")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "standard_sh" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'standard_sot' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "standard_sot" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("standard_sot")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "standard_sot" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'standard_sotpct' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "standard_sotpct" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("standard_sotpct")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "standard_sotpct" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'standard_dist' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "standard_dist" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("standard_dist")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "standard_dist" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'expected_xg' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "expected_xg" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("expected_xg")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "expected_xg" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'expected_npxg' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "expected_npxg" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("expected_npxg")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "expected_npxg" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'shooting' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM shooting
UNION ALL
SELECT 'playing_time' AS stat_type, 'league' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "league" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "league" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'season' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "season" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "season" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'team' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'player' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "player" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "player" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'nation' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "nation" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "nation" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'born' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "born" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'pos' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "pos" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "pos" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'age' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "age" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "age" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'playing_time_90s' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_90s")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_90s" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'playing_time_mp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_mp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_mp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_mp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'playing_time_min' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_min" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_min")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_min" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'playing_time_mn_per_mp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "playing_time_mn_per_mp" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("playing_time_mn_per_mp")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "playing_time_mn_per_mp" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'starts_starts' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "starts_starts" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("starts_starts")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "starts_starts" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'team_success_ong' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team_success_ong" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("team_success_ong")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team_success_ong" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'team_success_onga' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team_success_onga" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("team_success_onga")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team_success_onga" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'team_success_plus_minus' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "team_success_plus_minus" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("team_success_plus_minus")) AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "team_success_plus_minus" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time
UNION ALL
SELECT 'playing_time' AS stat_type, 'fetched_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count,
  CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS DOUBLE) / count(*) AS null_share FROM playing_time

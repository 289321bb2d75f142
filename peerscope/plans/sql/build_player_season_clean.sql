WITH l_standard AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_mp ASC NULLS FIRST, playing_time_starts ASC NULLS FIRST, playing_time_min ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, performance_gls ASC NULLS FIRST, performance_ast ASC NULLS FIRST, performance_g_plus_a ASC NULLS FIRST, performance_pk ASC NULLS FIRST, performance_crdy ASC NULLS FIRST, performance_crdr ASC NULLS FIRST, expected_xg ASC NULLS FIRST, expected_npxg ASC NULLS FIRST, expected_xag ASC NULLS FIRST, progression_prgc ASC NULLS FIRST, progression_prgp ASC NULLS FIRST, progression_prgr ASC NULLS FIRST, per_90_minutes_gls ASC NULLS FIRST, per_90_minutes_ast ASC NULLS FIRST, per_90_minutes_xg ASC NULLS FIRST, per_90_minutes_npxg ASC NULLS FIRST) AS _rn FROM standard) WHERE _rn = 1),
l_passing AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, total_cmp ASC NULLS FIRST, total_att ASC NULLS FIRST, total_cmppct ASC NULLS FIRST, total_totdist ASC NULLS FIRST, total_prgdist ASC NULLS FIRST, short_cmppct ASC NULLS FIRST, medium_cmppct ASC NULLS FIRST, long_cmp ASC NULLS FIRST, long_att ASC NULLS FIRST, long_cmppct ASC NULLS FIRST, ast ASC NULLS FIRST, xag ASC NULLS FIRST, expected_xa ASC NULLS FIRST, kp ASC NULLS FIRST, final_third ASC NULLS FIRST, ppa ASC NULLS FIRST, crspa ASC NULLS FIRST, prgp ASC NULLS FIRST) AS _rn FROM passing) WHERE _rn = 1),
l_defense AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, tackles_tkl ASC NULLS FIRST, tackles_tklw ASC NULLS FIRST, challenges_tkl ASC NULLS FIRST, blocks_blocks ASC NULLS FIRST, interceptions ASC NULLS FIRST, tkl_plus_int ASC NULLS FIRST, clr ASC NULLS FIRST, err ASC NULLS FIRST) AS _rn FROM defense) WHERE _rn = 1),
l_possession AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, touches_touches ASC NULLS FIRST, take_ons_att ASC NULLS FIRST, take_ons_succ ASC NULLS FIRST, take_ons_succpct ASC NULLS FIRST, carries_carries ASC NULLS FIRST, carries_prgc ASC NULLS FIRST, carries_cpa ASC NULLS FIRST, carries_mis ASC NULLS FIRST, carries_dis ASC NULLS FIRST, receiving_prgr ASC NULLS FIRST) AS _rn FROM possession) WHERE _rn = 1),
l_goal_shot_creation AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, sca_sca ASC NULLS FIRST, sca_sca90 ASC NULLS FIRST, gca_gca ASC NULLS FIRST, gca_gca90 ASC NULLS FIRST) AS _rn FROM goal_shot_creation) WHERE _rn = 1),
l_misc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, performance_crdy ASC NULLS FIRST, performance_fls ASC NULLS FIRST, performance_fld ASC NULLS FIRST, performance_off ASC NULLS FIRST, performance_crs ASC NULLS FIRST, performance_recov ASC NULLS FIRST, aerial_duels_won ASC NULLS FIRST, aerial_duels_lost ASC NULLS FIRST, aerial_duels_wonpct ASC NULLS FIRST) AS _rn FROM misc) WHERE _rn = 1),
l_shooting AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, standard_gls ASC NULLS FIRST, standard_sh ASC NULLS FIRST, standard_sot ASC NULLS FIRST, standard_sotpct ASC NULLS FIRST, standard_dist ASC NULLS FIRST, expected_xg ASC NULLS FIRST, expected_npxg ASC NULLS FIRST) AS _rn FROM shooting) WHERE _rn = 1),
l_playing_time AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, player, nation, born ORDER BY fetched_at DESC NULLS LAST, pos ASC NULLS FIRST, age ASC NULLS FIRST, playing_time_90s ASC NULLS FIRST, playing_time_mp ASC NULLS FIRST, playing_time_min ASC NULLS FIRST, playing_time_mn_per_mp ASC NULLS FIRST, starts_starts ASC NULLS FIRST, team_success_ong ASC NULLS FIRST, team_success_onga ASC NULLS FIRST, team_success_plus_minus ASC NULLS FIRST) AS _rn FROM playing_time) WHERE _rn = 1),
base AS (SELECT s.league, s.season, s.team, s.player, s.nation, s.born, s.pos, s.age, s.playing_time_mp, s.playing_time_starts, s.playing_time_min, s.playing_time_90s, s.performance_gls, s.performance_ast, s.performance_g_plus_a, s.performance_pk, s.performance_crdy, s.performance_crdr, s.expected_xg, s.expected_npxg, s.expected_xag, s.progression_prgc, s.progression_prgp, s.progression_prgr, s.per_90_minutes_gls, s.per_90_minutes_ast, s.per_90_minutes_xg, s.per_90_minutes_npxg, s.fetched_at, passing.total_cmp AS "passing__total_cmp", passing.total_att AS "passing__total_att", passing.total_cmppct AS "passing__total_cmppct", passing.total_totdist AS "passing__total_totdist", passing.total_prgdist AS "passing__total_prgdist", passing.short_cmppct AS "passing__short_cmppct", passing.medium_cmppct AS "passing__medium_cmppct", passing.long_cmp AS "passing__long_cmp", passing.long_att AS "passing__long_att", passing.long_cmppct AS "passing__long_cmppct", passing.ast AS "passing__ast", passing.xag AS "passing__xag", passing.expected_xa AS "passing__expected_xa", passing.kp AS "passing__kp", passing.final_third AS "passing__final_third", passing.ppa AS "passing__ppa", passing.crspa AS "passing__crspa", passing.prgp AS "passing__prgp", passing.fetched_at AS "passing__fetched_at", defense.tackles_tkl AS "defense__tackles_tkl", defense.tackles_tklw AS "defense__tackles_tklw", defense.challenges_tkl AS "defense__challenges_tkl", defense.blocks_blocks AS "defense__blocks_blocks", defense.interceptions AS "defense__interceptions", defense.tkl_plus_int AS "defense__tkl_plus_int", defense.clr AS "defense__clr", defense.err AS "defense__err", defense.fetched_at AS "defense__fetched_at", possession.touches_touches AS "possession__touches_touches", possession.take_ons_att AS "possession__take_ons_att", possession.take_ons_succ AS "possession__take_ons_succ", possession.take_ons_succpct AS "possession__take_ons_succpct", possession.carries_carries AS "possession__carries_carries", possession.carries_prgc AS "possession__carries_prgc", possession.carries_cpa AS "possession__carries_cpa", possession.carries_mis AS "possession__carries_mis", possession.carries_dis AS "possession__carries_dis", possession.receiving_prgr AS "possession__receiving_prgr", possession.fetched_at AS "possession__fetched_at", goal_shot_creation.sca_sca AS "goal_shot_creation__sca_sca", goal_shot_creation.sca_sca90 AS "goal_shot_creation__sca_sca90", goal_shot_creation.gca_gca AS "goal_shot_creation__gca_gca", goal_shot_creation.gca_gca90 AS "goal_shot_creation__gca_gca90", goal_shot_creation.fetched_at AS "goal_shot_creation__fetched_at", misc.performance_crdy AS "misc__performance_crdy", misc.performance_fls AS "misc__performance_fls", misc.performance_fld AS "misc__performance_fld", misc.performance_off AS "misc__performance_off", misc.performance_crs AS "misc__performance_crs", misc.performance_recov AS "misc__performance_recov", misc.aerial_duels_won AS "misc__aerial_duels_won", misc.aerial_duels_lost AS "misc__aerial_duels_lost", misc.aerial_duels_wonpct AS "misc__aerial_duels_wonpct", misc.fetched_at AS "misc__fetched_at", shooting.standard_gls AS "shooting__standard_gls", shooting.standard_sh AS "shooting__standard_sh", shooting.standard_sot AS "shooting__standard_sot", shooting.standard_sotpct AS "shooting__standard_sotpct", shooting.standard_dist AS "shooting__standard_dist", shooting.expected_xg AS "shooting__expected_xg", shooting.expected_npxg AS "shooting__expected_npxg", shooting.fetched_at AS "shooting__fetched_at", playing_time.playing_time_mp AS "playing_time__playing_time_mp", playing_time.playing_time_min AS "playing_time__playing_time_min", playing_time.playing_time_mn_per_mp AS "playing_time__playing_time_mn_per_mp", playing_time.starts_starts AS "playing_time__starts_starts", playing_time.team_success_ong AS "playing_time__team_success_ong", playing_time.team_success_onga AS "playing_time__team_success_onga", playing_time.team_success_plus_minus AS "playing_time__team_success_plus_minus", playing_time.fetched_at AS "playing_time__fetched_at" FROM l_standard AS s LEFT JOIN l_passing AS passing ON s.league IS NOT DISTINCT FROM passing.league AND s.season IS NOT DISTINCT FROM passing.season AND s.team IS NOT DISTINCT FROM passing.team AND s.player IS NOT DISTINCT FROM passing.player AND s.nation IS NOT DISTINCT FROM passing.nation AND s.born IS NOT DISTINCT FROM passing.born LEFT JOIN l_defense AS defense ON s.league IS NOT DISTINCT FROM defense.league AND s.season IS NOT DISTINCT FROM defense.season AND s.team IS NOT DISTINCT FROM defense.team AND s.player IS NOT DISTINCT FROM defense.player AND s.nation IS NOT DISTINCT FROM defense.nation AND s.born IS NOT DISTINCT FROM defense.born LEFT JOIN l_possession AS possession ON s.league IS NOT DISTINCT FROM possession.league AND s.season IS NOT DISTINCT FROM possession.season AND s.team IS NOT DISTINCT FROM possession.team AND s.player IS NOT DISTINCT FROM possession.player AND s.nation IS NOT DISTINCT FROM possession.nation AND s.born IS NOT DISTINCT FROM possession.born LEFT JOIN l_goal_shot_creation AS goal_shot_creation ON s.league IS NOT DISTINCT FROM goal_shot_creation.league AND s.season IS NOT DISTINCT FROM goal_shot_creation.season AND s.team IS NOT DISTINCT FROM goal_shot_creation.team AND s.player IS NOT DISTINCT FROM goal_shot_creation.player AND s.nation IS NOT DISTINCT FROM goal_shot_creation.nation AND s.born IS NOT DISTINCT FROM goal_shot_creation.born LEFT JOIN l_misc AS misc ON s.league IS NOT DISTINCT FROM misc.league AND s.season IS NOT DISTINCT FROM misc.season AND s.team IS NOT DISTINCT FROM misc.team AND s.player IS NOT DISTINCT FROM misc.player AND s.nation IS NOT DISTINCT FROM misc.nation AND s.born IS NOT DISTINCT FROM misc.born LEFT JOIN l_shooting AS shooting ON s.league IS NOT DISTINCT FROM shooting.league AND s.season IS NOT DISTINCT FROM shooting.season AND s.team IS NOT DISTINCT FROM shooting.team AND s.player IS NOT DISTINCT FROM shooting.player AND s.nation IS NOT DISTINCT FROM shooting.nation AND s.born IS NOT DISTINCT FROM shooting.born LEFT JOIN l_playing_time AS playing_time ON s.league IS NOT DISTINCT FROM playing_time.league AND s.season IS NOT DISTINCT FROM playing_time.season AND s.team IS NOT DISTINCT FROM playing_time.team AND s.player IS NOT DISTINCT FROM playing_time.player AND s.nation IS NOT DISTINCT FROM playing_time.nation AND s.born IS NOT DISTINCT FROM playing_time.born),
canon AS (SELECT league, season, team, player, nation, born, pos, CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END AS nineties, CASE WHEN NOT isnan("passing__total_cmppct") THEN "passing__total_cmppct" END AS "pass_cmp_pct", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("passing__total_att") THEN "passing__total_att" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "passes_att_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("passing__prgp") THEN "passing__prgp" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "prog_passes_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("passing__final_third") THEN "passing__final_third" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "passes_final_third_p90", CASE WHEN NOT isnan("passing__long_cmppct") THEN "passing__long_cmppct" END AS "long_pass_cmp_pct", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("passing__kp") THEN "passing__kp" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "key_passes_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("passing__expected_xa") THEN "passing__expected_xa" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "xa_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("passing__crspa") THEN "passing__crspa" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "crosses_pa_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("defense__tkl_plus_int") THEN "defense__tkl_plus_int" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "tkl_int_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("defense__clr") THEN "defense__clr" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "clr_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("defense__err") THEN "defense__err" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "errors_p90", CASE WHEN NOT isnan("misc__aerial_duels_wonpct") THEN "misc__aerial_duels_wonpct" END AS "aerial_win_pct", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("possession__carries_prgc") THEN "possession__carries_prgc" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "prog_carries_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("possession__carries_cpa") THEN "possession__carries_cpa" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "carries_pa_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("possession__take_ons_succ") THEN "possession__take_ons_succ" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "succ_takeons_p90", CASE WHEN NOT isnan("possession__take_ons_succpct") THEN "possession__take_ons_succpct" END AS "takeon_succ_pct", CASE WHEN NOT isnan("goal_shot_creation__sca_sca90") THEN "goal_shot_creation__sca_sca90" END AS "sca_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("possession__carries_mis") THEN "possession__carries_mis" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) + (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("possession__carries_dis") THEN "possession__carries_dis" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "mis_dis_p90", (CASE WHEN CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END <> 0 THEN CASE WHEN NOT isnan("misc__performance_fls") THEN "misc__performance_fls" END / CASE WHEN NOT isnan(playing_time_90s) THEN playing_time_90s END END) AS "fouls_p90", CASE WHEN NOT isnan("per_90_minutes_npxg") THEN "per_90_minutes_npxg" END AS "Per_90_Minutes_npxG", CAST(CASE WHEN regexp_matches(regexp_replace(CAST(playing_time_min AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(regexp_replace(CAST(playing_time_min AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) AS minutes, CAST(CASE WHEN regexp_matches(regexp_replace(CAST(age AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(regexp_replace(CAST(age AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS BIGINT) AS age_n FROM base),
based AS (SELECT *, CASE WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'GK' THEN 'GK' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'DF' THEN 'DF' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'MF' THEN 'MF' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'FW' THEN 'FW' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'DF,MF' THEN 'DFMF' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'MF,DF' THEN 'MFDF' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'MF,FW' THEN 'MFFW' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'FW,MF' THEN 'FWMF' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'DF,FW' THEN 'DFFW' WHEN regexp_replace(coalesce(pos, ''), '\s+', '', 'g') = 'FW,DF' THEN 'FWDF' END AS _base FROM canon), labelled AS (SELECT * EXCLUDE (_pb), _pb.b AS position_bucket, _pb.r AS position_bucket_reason FROM (SELECT *, CASE WHEN strpos(regexp_replace(coalesce(pos, ''), '\s+', '', 'g'), 'GK') > 0 THEN {'b': 'GK', 'r': 'POS_HAS_GK'} WHEN _base = 'FW' THEN {'b': 'CF', 'r': 'POS_FW_ONLY'} WHEN _base = 'MFFW' THEN {'b': 'WIDE', 'r': 'POS_MF_FW'} WHEN _base = 'FWMF' THEN {'b': 'WIDE', 'r': 'POS_MF_FW'} WHEN _base = 'MF' THEN {'b': 'DMCM', 'r': 'POS_MF_ONLY'} WHEN _base = 'MFDF' THEN {'b': 'DMCM', 'r': 'POS_MF_DF'} WHEN _base = 'DF' AND "aerial_win_pct" >= 55.0e0 THEN {'b': 'CB', 'r': 'DF_CB_AERIAL'} WHEN _base = 'DF' AND "clr_p90" >= 4.0e0 THEN {'b': 'CB', 'r': 'DF_CB_CLEARANCES'} WHEN _base = 'DF' AND "crosses_pa_p90" >= 1.2e0 THEN {'b': 'FB', 'r': 'DF_FB_CROSSES'} WHEN _base = 'DF' AND "xa_p90" >= 0.08e0 THEN {'b': 'FB', 'r': 'DF_FB_XA'} WHEN _base = 'DF' THEN {'b': 'CB', 'r': 'DF_DEFAULT'} WHEN _base = 'DFMF' AND "crosses_pa_p90" >= 1.0e0 THEN {'b': 'FB', 'r': 'DFMF_FB_CROSSES'} WHEN _base = 'DFMF' AND "xa_p90" >= 0.06e0 THEN {'b': 'FB', 'r': 'DFMF_FB_XA'} WHEN _base = 'DFMF' THEN {'b': 'DMCM', 'r': 'DFMF_DEFAULT'} WHEN _base IS NOT NULL THEN {'b': 'OTHER', 'r': 'POS_' || _base} ELSE {'b': 'OTHER', 'r': 'POS_UNKNOWN'} END AS _pb FROM based)),
clean AS (SELECT league, season, team, player, nation, born, pos, age_n AS age, minutes, nineties, position_bucket, position_bucket_reason, "pass_cmp_pct", "passes_att_p90", "prog_passes_p90", "passes_final_third_p90", "long_pass_cmp_pct", "key_passes_p90", "xa_p90", "crosses_pa_p90", "tkl_int_p90", "clr_p90", "errors_p90", "aerial_win_pct", "prog_carries_p90", "carries_pa_p90", "succ_takeons_p90", "takeon_succ_pct", "sca_p90", "mis_dis_p90", "fouls_p90", "Per_90_Minutes_npxG" FROM labelled WHERE minutes >= 900 AND position_bucket <> 'GK')
SELECT * FROM clean

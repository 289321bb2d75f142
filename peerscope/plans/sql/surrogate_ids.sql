WITH k AS (SELECT DISTINCT league, season, team, player, nation, born FROM standard),
ids AS (SELECT *, sha1(coalesce(lower(regexp_replace(CAST(player AS VARCHAR), '^\s+|\s+$', '', 'g')), 'nan') || '|' || coalesce(lower(regexp_replace(CAST(nation AS VARCHAR), '^\s+|\s+$', '', 'g')), 'nan') || '|' || coalesce(lower(regexp_replace(CAST(born AS VARCHAR), '^\s+|\s+$', '', 'g')), 'nan')) AS player_id,
  sha1(coalesce(lower(regexp_replace(CAST(team AS VARCHAR), '^\s+|\s+$', '', 'g')), 'nan') || '|' || coalesce(lower(regexp_replace(CAST(league AS VARCHAR), '^\s+|\s+$', '', 'g')), 'nan') || '|' || coalesce(lower(regexp_replace(CAST(season AS VARCHAR), '^\s+|\s+$', '', 'g')), 'nan')) AS team_id FROM k)
SELECT *, sha1(player_id || '|' || team_id || '|' || coalesce(league, 'nan') || '|' || coalesce(season, 'nan')) AS player_team_season_id FROM ids

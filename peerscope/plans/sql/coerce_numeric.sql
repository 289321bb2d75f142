SELECT league, season, team, player, nation, born, fetched_at, playing_time_min AS minutes_text,
  CASE WHEN regexp_matches(regexp_replace(CAST(playing_time_min AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(regexp_replace(CAST(playing_time_min AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS minutes, CASE WHEN regexp_matches(regexp_replace(CAST(age AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(regexp_replace(CAST(age AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age FROM standard

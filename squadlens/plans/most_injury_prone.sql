-- The ten most injury-prone stored players.
SELECT s.player_id, p.player_name, p.team, s.total_injuries, s.injury_prone_score
FROM injury_summary_store s JOIN squad_players p USING (player_id)
ORDER BY s.injury_prone_score DESC NULLS LAST, s.player_id LIMIT 10

"""Plans: stage builders from landed tables, the packaged jobs and the staged refresh."""

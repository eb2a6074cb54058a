"""Reports and scheduled jobs: pure DataFrame functions plus ``run_*`` entry points over a table folder."""

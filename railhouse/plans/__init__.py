"""Layer models and jobs: bronze, silver, gold, reports, checks and refreshes."""

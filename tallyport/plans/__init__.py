"""Jobs that maintain the data lake: full refreshes, daily runs, backfills, incremental merges."""

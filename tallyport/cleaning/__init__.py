"""Trade record cleaning: the standard pipeline, audits and alternative strategies."""

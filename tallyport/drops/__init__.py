"""Daily file drops: arrival audits, format validation, quality checks and corrections."""

"""Reporting tables: the gold summary, dashboard widgets, KPIs and trade analyses."""

"""Data quality checks on the source tables, and reconciliations that explain the reports' counts."""

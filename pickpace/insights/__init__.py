"""Analyses built on the reports and on consignment history."""

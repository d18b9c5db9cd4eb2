"""Exact analyses of email quality by agency, period, domain, address and booking."""

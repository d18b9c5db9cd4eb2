"""Reports that provide the dashboard metrics."""

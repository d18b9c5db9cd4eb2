"""Email address recovery and fuzzy duplicate detection."""

"""End-to-end jobs that refresh and publish the derived tables."""

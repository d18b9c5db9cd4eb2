"""Data quality checks for sources before a refresh and stored tables after it."""

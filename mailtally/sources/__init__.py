"""Readers and writers for input tables, the snapshot store, month partitions, CSV and JDBC."""

"""Readers and writers for landing tables, CSV files, stored tables, the warehouse and JDBC."""

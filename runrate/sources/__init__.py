"""Data sources and sinks: declared input tables, the warehouse and scratch storage."""

"""Readers and writers: raw tables, the prepared CSV export and the warehouse store."""

"""Structured Streaming jobs over arriving timesheet rows."""

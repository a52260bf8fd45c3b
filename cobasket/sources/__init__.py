"""Readers and writers for pair files, JSON Lines, reports and tables persisted by jobs."""

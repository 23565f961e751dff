"""Readers and writers: stored tables, landed payloads, run logs, lake and JDBC."""

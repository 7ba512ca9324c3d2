"""Readers and writers: stored tables, landed payloads, news and file round trips."""

"""Readers and writers: CSV exports, the message topic, the score log and plain tables."""

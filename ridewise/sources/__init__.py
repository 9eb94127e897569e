"""Readers and writers: raw exports, the clean table, stations, streams."""

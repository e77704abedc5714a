"""Readers and writers: raw logs, files in several formats, topics, feeds and the cell store."""

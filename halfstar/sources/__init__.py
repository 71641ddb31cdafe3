"""Readers and writers: typed tables, raw text exports, zip archives and saved snapshots."""

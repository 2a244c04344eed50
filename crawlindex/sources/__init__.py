"""Readers and writers: declared-schema scans, snapshot tables, storage cells, HTML."""

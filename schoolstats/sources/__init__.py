"""Readers and writers: typed table loads, SQL dumps, remote tables, files, JSON."""

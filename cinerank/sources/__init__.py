"""Readers and writers: typed tables, raw export lines, reports."""

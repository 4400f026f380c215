"""Readers and writers: typed table scans, bar files, metric tables, model store."""

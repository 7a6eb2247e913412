"""Readers and writers: typed table scans, delimited feed parsing, manifests and sinks."""

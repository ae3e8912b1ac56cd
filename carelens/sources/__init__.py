"""Readers and writers: typed table scans, clinical record loaders, text formats, artifacts."""

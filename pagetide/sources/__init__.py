"""Readers and writers: dump text, exclusion list, load requests, page store."""

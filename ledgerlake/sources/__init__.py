"""Readers and writers: the feed, the raw zone, silver and gold exports."""

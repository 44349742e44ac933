"""Readers and writers for change feeds, raw objects, stored tables and the catalog."""

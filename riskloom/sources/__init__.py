"""Readers and writers for raw feeds, messages, customer files and the keyed table store."""

"""Readers and writers: project tables, posted JSON, CSV lines, the event store."""

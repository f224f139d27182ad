"""Readers and writers: tables, text folders, broker topics, replayed streams and sinks."""

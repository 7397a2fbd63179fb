"""Readers and writers: text lines, ::-delimited tables, key/value text sinks and folder listings."""

"""Readers and writers: feed tables, raw lake files (CSV, column-oriented JSON) and sinks."""

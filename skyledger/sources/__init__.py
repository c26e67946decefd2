"""Readers and writers: named tables, raw export files, payloads, stages."""

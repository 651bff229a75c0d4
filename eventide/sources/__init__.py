"""Readers and parsers: tables, text and JSON files, message topics, log envelopes."""

"""Readers, parsers and writers of the message tables."""

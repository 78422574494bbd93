"""Readers and writers for session data and the subscriber marts."""

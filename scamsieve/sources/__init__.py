"""Readers with declared schemas, labelled-source specs and the corpus CSV format."""

"""Readers and writers of landed documents and catalog tables."""

"""Readers and writers: raw exports, CSV, versioned tables."""

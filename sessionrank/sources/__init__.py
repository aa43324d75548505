"""Readers, writers and storage for job outputs."""

"""Readers and writers for tables, manifests, databases and versioned output directories."""

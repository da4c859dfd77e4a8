"""Batch jobs run by the CLI, which read from input paths and write to output paths."""

"""Batch jobs that read from a source path and write results to an output path."""

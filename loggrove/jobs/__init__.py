"""Batch jobs that read from sources and write their results to output directories."""

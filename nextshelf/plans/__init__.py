"""Batch jobs, organized into one subpackage per domain."""

"""Batch jobs that chain operators between stored inputs and outputs. All jobs are idempotent."""

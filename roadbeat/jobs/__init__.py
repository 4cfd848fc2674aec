"""Batch jobs that write tables or publish messages. Each can be rerun after a failure."""

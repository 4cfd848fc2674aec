"""Reading and writing: tables, message logs, sinks and shared storage."""

"""End-to-end jobs that read landed input, write tables and are safe to rerun after a failure."""

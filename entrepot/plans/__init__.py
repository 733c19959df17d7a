"""End-to-end jobs that read from input paths, apply operators and produce a result."""

"""End-to-end jobs that orchestrate the other packages."""

"""End-to-end jobs: read the lab's tables, run operators, write results."""

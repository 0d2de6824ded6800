"""End-to-end jobs: each reads the raw tables of a folder and returns a result DataFrame."""

"""Query-level jobs: each reads a data folder and returns a DataFrame (some also write)."""

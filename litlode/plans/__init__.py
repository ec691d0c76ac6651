"""End-to-end jobs. Each reads its inputs from paths, applies operators and returns a DataFrame."""

"""End-to-end jobs over landed extracts and stored tables."""

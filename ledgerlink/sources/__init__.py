"""Reading landed extracts and storing, upserting and logging result tables."""

"""Gold reports and the end-to-end jobs of the lake."""

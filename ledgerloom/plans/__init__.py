"""End-to-end jobs of the close and the reports built on its tables."""

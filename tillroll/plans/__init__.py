"""End-to-end jobs: from the point-of-sale tables to stored summary and segment tables."""

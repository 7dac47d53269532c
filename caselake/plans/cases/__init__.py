"""Case management on the corpus: versions, follow-ups and duplicates."""

"""Domain logic for raw listings: cleaning, deduplication and reporting."""

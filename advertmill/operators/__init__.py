"""DataFrame transformations: extraction, enrichment, merging and crawl planning."""

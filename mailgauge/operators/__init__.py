"""DataFrame transformations for parsing, counting, matching and reporting."""

"""Main text extraction from web pages using DOM tree scoring."""

"""Word counts for documents and view counts for web pages, using exact string matching."""

"""Readers: file trees, message tables and streams, crawl state, the index."""

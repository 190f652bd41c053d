"""Composed jobs: publish, backfill, index build, answering, crawl rounds."""

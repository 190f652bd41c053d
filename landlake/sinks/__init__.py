"""Writers: message topics and folders, the lake, the index, crawl state."""

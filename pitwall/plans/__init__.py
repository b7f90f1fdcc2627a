"""Jobs composed from the operators: batch rebuild, API flattening, feed loading,
scrape planning and dimension merges."""

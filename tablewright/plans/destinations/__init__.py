"""Travel destinations: rank cities and hotels using stored weather API responses and crawled hotel pages."""

"""Sources: scans of landed data, HTTP collection and paging."""

"""Reading landed data and raw API pages, and writing landed runs."""

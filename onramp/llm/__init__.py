"""Training-data operators over document corpora: cleaning, deduplication, mixing and packing."""

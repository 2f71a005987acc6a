"""Reading the raw sources and writing the warehouse's tables."""

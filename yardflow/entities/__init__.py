"""Domain entities derived from the raw extracts: visits, cargo lists, lifts, transfers and stays."""

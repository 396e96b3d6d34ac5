"""Load source files and raw extracts into typed, validated staging tables."""

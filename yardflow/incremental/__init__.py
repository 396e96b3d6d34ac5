"""Incremental table updates for new, late-arriving and replayed deliveries."""

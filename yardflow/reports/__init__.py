"""Operational reports on throughput, dwell time, inventory and yard stack utilisation."""

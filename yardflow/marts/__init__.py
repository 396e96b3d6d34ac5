"""The two throughput marts. They follow different business rules and are not expected to reconcile."""

"""End-to-end pipelines: the steps, checks and tables that turn delivered data into a published mart."""

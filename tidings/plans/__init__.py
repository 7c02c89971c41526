"""End-to-end pipelines and ready-to-run jobs."""

"""Basketball tryout roster pipelines: ingestion, export, corrections and per-school summaries."""

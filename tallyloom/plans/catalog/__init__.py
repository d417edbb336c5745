"""Game store catalog jobs: match the catalog and usage feeds, load a star schema, and rank genres and games."""

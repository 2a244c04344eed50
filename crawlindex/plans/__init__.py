"""Multi-stage jobs: the indexing pipeline, refresh runs and region merges."""

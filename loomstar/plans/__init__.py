"""Whole jobs: imports that load the star, replays, ingestion of files and uploads, repair."""

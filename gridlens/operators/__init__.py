"""Reusable relational building blocks: versions, snapshots, top-k, fits and merit order."""

"""DataFrame transforms; each works on batch and streaming DataFrames alike."""

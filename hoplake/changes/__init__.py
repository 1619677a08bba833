"""Change data processing: merging updates into stored layers and comparing daily snapshots."""

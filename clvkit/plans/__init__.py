"""Composite pipelines: preparation, both valuations, segments, reports, the whole run."""

"""End-to-end load pipelines, each composed of a source, a mapper and a sink."""

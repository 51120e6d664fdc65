"""Inputs and outputs: landed feed tables, CSV report trees, the registry, and
the feature sinks."""

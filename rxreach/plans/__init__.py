"""Composed jobs: the staged pipeline and the named queries over it."""

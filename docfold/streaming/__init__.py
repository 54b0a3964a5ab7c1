"""Streaming forms of the keyed operators, the runner and push queries."""
from docfold.streaming.watch import watch_changes

__all__ = [
    "watch_changes",
]

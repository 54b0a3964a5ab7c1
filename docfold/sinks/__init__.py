"""Targets: keyed document collections, changelogs and mirrors."""
from docfold.sinks.store import DocumentStore
from docfold.sinks.upsert import latest_change, upsert_by_key

__all__ = ["DocumentStore", "latest_change", "upsert_by_key"]

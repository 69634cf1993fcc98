"""Idempotent writers: partition overwrites, search documents, JSON lines and messages."""

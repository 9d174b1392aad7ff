"""Detect license texts and notices in documents, regardless of line wrapping, punctuation or minor edits."""

"""Readers and writers: rating lines and files, the review dump, predictions."""

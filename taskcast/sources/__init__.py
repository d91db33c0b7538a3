"""Readers and writers: task tables, snapshots, text lines and datasets."""

"""Readers, writers and stores. Paths can point to any Hadoop-compatible file system."""

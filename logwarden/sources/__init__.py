"""Readers and writers at the edges of the jobs: tables, the broker topic, the lake."""

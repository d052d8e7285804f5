"""Readers and writers at the edges: warehouse tables, raw files, CSV, pages, rates."""

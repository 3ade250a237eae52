"""Composed jobs: raw files to segment tables, segments to model scores."""

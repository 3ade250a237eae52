"""Readers and writers: raw track and label inputs, segment tables and reports."""

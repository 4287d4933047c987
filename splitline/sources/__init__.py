"""Readers and writers: explicit schemas, per-edition outputs, merged tables and saved models."""

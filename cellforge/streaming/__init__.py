"""Incremental maintenance: batch upserts of late samples and streaming cycle statistics."""

"""Resumable multi-step pipelines that publish one directory per result."""

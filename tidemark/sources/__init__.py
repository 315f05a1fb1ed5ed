"""Readers and parsers for the raw inputs."""

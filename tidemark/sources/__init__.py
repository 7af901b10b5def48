"""Readers and writers for the lake, the warehouse tables and text inputs."""

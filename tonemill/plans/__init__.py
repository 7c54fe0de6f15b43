"""Batch jobs that take input and output paths. Each is also a ``python -m tonemill`` command."""

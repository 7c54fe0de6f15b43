"""Spark ML encoder and head stages, compatible with built-in pipelines, tuners and evaluators."""

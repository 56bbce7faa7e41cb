"""Idempotent end-to-end jobs that read an input folder and write an output folder."""

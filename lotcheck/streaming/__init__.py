"""Streaming checks. Each call resumes from its checkpoint, processes the new files, then stops."""

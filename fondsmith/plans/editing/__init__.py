"""Previewing, applying, resuming and undoing bulk edits."""

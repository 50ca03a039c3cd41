"""Executive dashboard: per-sheet metrics and their underlying extracts."""

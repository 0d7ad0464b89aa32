"""Column-level helpers: strict JSON typing and audit text formatting."""

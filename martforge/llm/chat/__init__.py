"""Render conversations as training text, with round-trip validation of the turns."""

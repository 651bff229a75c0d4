"""Relational, windowed and sequential operators expressed as DataFrame plans."""

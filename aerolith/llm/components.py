"""Connected components, as the near-duplicate search uses them."""

from aerolith.operators.components import components

__all__ = ["components"]

"""Cart-abandonment recovery on Spark: select recipients, track sends, and attribute revenue."""

from cartwake.config import Rules, Wording

__all__ = ["Rules", "Wording"]

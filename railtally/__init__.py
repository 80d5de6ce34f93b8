"""Railway traffic analytics on Spark: load a train feed, model its passages, report on them."""

from railtally.config import DEFAULT, Config

__all__ = ["DEFAULT", "Config"]

"""Join forum comments about stocks to market quotes from the time they were posted."""

__version__ = "0.1.0"

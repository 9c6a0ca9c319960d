"""DataFrame -> DataFrame building blocks, usable with ``df.transform``."""

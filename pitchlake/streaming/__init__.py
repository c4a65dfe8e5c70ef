"""Streaming jobs. None uses a watermark, because files, resends and notices must be processed however late they arrive."""

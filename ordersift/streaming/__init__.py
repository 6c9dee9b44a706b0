"""Streaming jobs that process incoming files and notices. None uses a watermark, so late data is never dropped."""

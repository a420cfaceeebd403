"""Streaming jobs that keep warehouse tables up to date. None uses a watermark, so late events are never dropped."""

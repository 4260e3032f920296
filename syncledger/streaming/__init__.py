"""Closure requests as streams: throttling, debouncing and continuous closure."""

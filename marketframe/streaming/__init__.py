"""Structured Streaming jobs over live ticks and the feed log: closed and forming bars,
last prices, tagged ticks, decoded feed rows, kept-current indicators, live position events
and the whole live signal run, with exactly-once sinks."""

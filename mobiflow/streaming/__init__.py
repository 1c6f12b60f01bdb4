"""The jobs kept current over an arriving feed, with Structured Streaming."""

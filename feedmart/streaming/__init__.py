"""The trade and match loads driven by Structured Streaming."""

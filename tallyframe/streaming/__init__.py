"""The event-log monitor on Structured Streaming, with state that survives restarts."""

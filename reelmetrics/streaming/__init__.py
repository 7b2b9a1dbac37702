"""Event-stream decoding, the effectively-once loader, running aggregates and the publisher."""

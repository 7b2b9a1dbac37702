"""Sources and sinks: raw feeds, the table store and the event stream."""

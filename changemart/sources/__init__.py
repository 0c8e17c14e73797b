"""Table readers, the versioned table store and sinks."""

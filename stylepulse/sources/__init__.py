"""Input readers, staging relations and table sinks."""

"""Jobs. Each takes a session and paths, writes its outputs, and returns its main result."""

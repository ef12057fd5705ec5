"""Where jobs write: versioned tables and the delivery outbox."""

"""DataFrame -> DataFrame operators over classified log lines and events."""

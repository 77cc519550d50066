"""DataFrame building blocks: windows, statistics, retention and skew-safe joins."""

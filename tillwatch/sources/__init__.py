"""Data sources and sinks: tables, exports, topics, stream replays and the shared scratch directory."""

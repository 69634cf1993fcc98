"""Readers and decoders: landed tables, bus messages, feeds, configs and snapshot files."""

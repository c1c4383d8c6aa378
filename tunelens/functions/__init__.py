"""Column-level building blocks: mood rules, time handling and message codecs."""

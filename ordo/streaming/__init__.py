"""Message streams on Structured Streaming: sources, decoding and validation,
micro-batch runs with checkpoints, and keyed tables kept as change logs."""

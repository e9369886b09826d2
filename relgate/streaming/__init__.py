"""The guards run continuously with Structured Streaming (``foreachBatch``)."""

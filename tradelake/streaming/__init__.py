"""The order-item topic: decoding, landing, deduplication and live reports."""

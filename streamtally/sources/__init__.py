"""Readers and writers: topic records in Kafka's row layout and stored tables."""

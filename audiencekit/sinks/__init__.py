"""Outbound messages: builders, the outbox store and delivery."""

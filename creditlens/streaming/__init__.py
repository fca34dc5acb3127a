"""Structured Streaming form of the event-state tracker."""

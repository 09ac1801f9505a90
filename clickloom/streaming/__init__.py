"""Structured Streaming jobs over the event topic, the score log and a folder of exports."""

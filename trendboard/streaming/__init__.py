"""Streaming jobs. No watermarks are set because reports can arrive weeks late and must not be dropped."""

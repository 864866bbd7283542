"""Core jobs that run each layer's stream individually or the whole pipeline end to end."""

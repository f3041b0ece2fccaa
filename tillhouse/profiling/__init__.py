"""Jobs that profile the raw feed for data modeling and for monitoring incoming data."""

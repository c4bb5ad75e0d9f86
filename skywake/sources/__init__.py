"""Data sources and sinks: tables, topics, stored results and the geocoder."""

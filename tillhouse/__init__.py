"""Tillhouse: build a validated snowflake-schema sales warehouse from wide point-of-sale exports with PySpark."""

__version__ = "0.1.0"

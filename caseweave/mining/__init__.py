"""Process discovery and conformance checking."""

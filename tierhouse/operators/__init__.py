"""Skew-resistant DataFrame operators that stay parallel with hot keys or heavily duplicated rows."""

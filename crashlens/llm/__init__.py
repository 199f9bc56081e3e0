"""Preparing training text at corpus scale: each module is one operation on a documents or pages table."""

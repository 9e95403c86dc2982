"""Readers for landed inputs: order records, order CSV lines, listing pulls and
posted prediction requests."""

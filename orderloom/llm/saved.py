"""Intermediate tables of the text jobs."""

from orderloom.sources.scratch import Scratch, saved

__all__ = ["Scratch", "saved"]

"""Preparing training text for language models at corpus scale, as Spark jobs."""
